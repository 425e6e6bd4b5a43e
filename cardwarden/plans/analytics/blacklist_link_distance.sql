-- Each step of the recursion holds every client reached so far, and it ends once a step has reached nobody new.
WITH RECURSIVE links AS (
    SELECT a.client_id, b.client_id AS other FROM bank_clients a JOIN bank_clients b USING (phone) WHERE phone <> ''
    UNION
    SELECT a.client_id, b.client_id FROM bank_clients a JOIN bank_clients b USING (passport_num)
    WHERE passport_num <> ''
), listed AS (
    SELECT client_id FROM bank_clients SEMI JOIN passport_blacklist USING (passport_num)
), reached AS (
    SELECT 0 AS step, client_id, 0 AS hops, client_id AS source_client_id FROM listed
    UNION ALL (
        SELECT *
        FROM (
            SELECT step + 1 AS step, client_id, hops, source_client_id FROM reached
            UNION ALL
            SELECT step + 1, other, hops + 1, source_client_id FROM reached JOIN links USING (client_id)
        )
        WHERE EXISTS (SELECT 1 FROM reached WHERE hops = step)
        QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, source_client_id) = 1
    )
)
SELECT DISTINCT client_id, hops, source_client_id FROM reached
