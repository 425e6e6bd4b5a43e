WITH RECURSIVE listed_cards AS (
    SELECT card_num
    FROM bank_cards
    JOIN bank_accounts USING (account_num)
    JOIN bank_clients ON client_id = client
    WHERE passport_num IN (SELECT passport_num FROM passport_blacklist)
), edges AS (
    SELECT DISTINCT card_num, terminal, CAST(card_num IN (SELECT card_num FROM listed_cards) AS DOUBLE) AS prior_risk
    FROM card_transactions
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), terminals AS (
    SELECT 1 AS iteration, terminal, count(*) AS card_count, avg(prior_risk) AS risk FROM edges GROUP BY terminal
    UNION ALL
    SELECT iteration + 1, terminal, count(*), avg(risk)
    FROM (
        SELECT iteration, card_num, 0.15 * prior_risk + 0.85 * avg(risk) AS risk
        FROM terminals
        JOIN edges USING (terminal)
        WHERE iteration < 10
        GROUP BY iteration, card_num, prior_risk
    )
    JOIN edges USING (card_num)
    GROUP BY iteration, terminal
)
SELECT terminal, card_count, risk FROM terminals WHERE iteration = 10
