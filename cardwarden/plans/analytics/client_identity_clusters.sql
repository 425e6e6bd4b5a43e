WITH RECURSIVE links AS (
    SELECT a.client_id, b.client_id AS other FROM bank_clients a JOIN bank_clients b USING (phone) WHERE phone <> ''
    UNION
    SELECT a.client_id, b.client_id FROM bank_clients a JOIN bank_clients b USING (passport_num)
    WHERE passport_num <> ''
), listed AS (
    SELECT client_id FROM bank_clients SEMI JOIN passport_blacklist USING (passport_num)
), reachable AS (
    SELECT client_id, client_id AS member FROM bank_clients
    UNION
    SELECT r.client_id, l.other FROM reachable r JOIN links l ON l.client_id = r.member
)
SELECT r.client_id, min(member) AS cluster_id, count(*) AS cluster_size, count(listed.client_id) AS listed_clients
FROM reachable r
LEFT JOIN listed ON listed.client_id = member
GROUP BY r.client_id
