WITH candidates AS (
    SELECT coreid, deathid IS NULL AS living, constituency, (coresex = 'M') IS TRUE AS male,
           coalesce((SELECT sum(giftamount) FROM trimmed_gifts WHERE giftid = coreid AND gifttype IN ('g', 'y')), 0)
               AS giving
    FROM householders
), verdicts AS (
    SELECT e.*, a.giving AS own_giving, coalesce(b.giving, 0) AS partner_giving,
           CASE WHEN partner_id IS NULL THEN {'rule': 'no_id', 'won': true}
                WHEN own_role = 'ssp' AND partner_role = 'dsp' THEN {'rule': 'role', 'won': true}
                WHEN own_role = 'dsp' AND partner_role = 'ssp' THEN {'rule': 'role', 'won': false}
                WHEN a.living <> b.living THEN {'rule': 'living', 'won': a.living}
                WHEN (a.constituency = 'Alumni') <> (b.constituency = 'Alumni')
                    THEN {'rule': 'alumnus', 'won': a.constituency = 'Alumni'}
                WHEN (a.constituency = 'Friend') <> (b.constituency = 'Friend')
                    THEN {'rule': 'not_friend', 'won': b.constituency = 'Friend'}
                WHEN a.giving <> b.giving THEN {'rule': 'giving', 'won': a.giving > b.giving}
                WHEN a.male <> b.male THEN {'rule': 'male', 'won': a.male}
                ELSE {'rule': 'lower_id', 'won': person_id < partner_id} END AS verdict
    FROM current_spouses e
    JOIN candidates a ON a.coreid = person_id
    LEFT JOIN candidates b ON b.coreid = partner_id
    WHERE partner_id IS NULL OR b.coreid <> person_id
)
SELECT person_id, relkey, if(verdict.won, person_id, partner_id) AS head_id,
       if(verdict.won, partner_id, person_id) AS second_id, verdict.rule AS decided_by,
       if(verdict.won, own_giving, partner_giving) AS head_giving,
       if(verdict.won, partner_giving, own_giving) AS second_giving
FROM verdicts
