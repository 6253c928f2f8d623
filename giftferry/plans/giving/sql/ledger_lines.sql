-- Every ledger line with its transaction id, null if it has none.
SELECT g.*, (g.giftjntkey IN (0, 1)) IS TRUE AS is_primary,
       CASE WHEN g.giftjntkey IN (0, 1) THEN g.giftallkey WHEN g.giftjntkey > 5000 THEN parent.giftallkey END AS xid
FROM trimmed_gifts g
LEFT JOIN trimmed_gifts parent ON parent.giftkey = g.giftjntkey
