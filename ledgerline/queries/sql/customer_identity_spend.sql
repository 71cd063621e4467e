WITH RECURSIVE users AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(customer_email, {white_space})), '') AS mailbox
    FROM booked_lines
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM users AS a JOIN users AS b USING (mailbox)
), reachable AS (
    SELECT customer_id, customer_id AS other FROM users
    UNION
    SELECT reachable.customer_id, links.other
    FROM reachable JOIN links ON links.customer_id = reachable.other
), identities AS (
    SELECT customer_id, min(other) AS identity_id FROM reachable GROUP BY ALL
), spend AS (
    SELECT customer_id, sum(net_amount_eur)::DECIMAL(28, 2) AS own_spend_eur
    FROM booked_lines
    GROUP BY ALL
)
SELECT customer_id, identity_id,
    count(*) OVER (PARTITION BY identity_id) AS accounts,
    own_spend_eur,
    (sum(own_spend_eur) OVER (PARTITION BY identity_id))::DECIMAL(28, 2) AS identity_spend_eur
FROM spend JOIN identities USING (customer_id)
