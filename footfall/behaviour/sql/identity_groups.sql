WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT user_domain_id, nullif(translate(
        trim(user_custom_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS account
    FROM typed_devices WHERE user_domain_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.user_domain_id AS member, other.user_domain_id AS linked
    FROM sign_ins AS one JOIN sign_ins AS other USING (account)
), reachable AS (
    SELECT user_domain_id, user_domain_id AS member FROM sign_ins
    UNION SELECT user_domain_id, linked FROM reachable JOIN links USING (member)
)
SELECT reachable.user_domain_id, min(member) AS group_id, count(DISTINCT member) AS group_users,
       count(DISTINCT account) AS group_accounts
FROM reachable JOIN sign_ins ON sign_ins.user_domain_id = member
GROUP BY ALL
