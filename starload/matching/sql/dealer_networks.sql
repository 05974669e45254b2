WITH RECURSIVE links AS (
    SELECT DISTINCT dealer_id, branch_id
    FROM landing_sales
    WHERE dealer_id <> '' AND branch_id <> ''
), networks(dealer_id, network_id) USING KEY (dealer_id) AS (
    SELECT DISTINCT dealer_id, dealer_id FROM links
    UNION ALL
    SELECT b.dealer_id, min(changed.network_id)
    FROM networks changed
    JOIN links a ON a.dealer_id = changed.dealer_id
    JOIN links b ON b.branch_id = a.branch_id
    JOIN recurring.networks known ON known.dealer_id = b.dealer_id
    WHERE changed.network_id < known.network_id
    GROUP BY b.dealer_id
), members AS (
    SELECT 'dealer' AS member_type, dealer_id AS member_id, network_id FROM networks
    UNION
    SELECT 'branch', branch_id, network_id FROM links JOIN networks USING (dealer_id)
)
SELECT *,
    count(*) FILTER (member_type = 'dealer') OVER (PARTITION BY network_id) AS network_dealers,
    count(*) FILTER (member_type = 'branch') OVER (PARTITION BY network_id) AS network_branches
FROM members
