-- Crawl records delivered more than once, with their number of copies.
SELECT link_id, count(*) AS copies
FROM web_links
GROUP BY link_id
HAVING count(*) > 1
