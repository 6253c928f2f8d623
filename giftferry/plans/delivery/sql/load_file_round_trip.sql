SELECT giftkey::VARCHAR AS external_id, giftid AS donor_id, giftamount AS amount, gifteffdat AS effective_at,
       giftdate AS modified_at, giftanon IS DISTINCT FROM 'N' AS anonymous, giftchckno AS check_number,
       giftcomm AS comments
FROM gifts
