SELECT * EXCLUDE (route, pledge_xid, payment_xid) FROM migrated_payments WHERE route = 'closed_payment'
