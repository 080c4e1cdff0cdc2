-- Per UTC crawl date: records, distinct sources, unresolved targets and late arrivals.
SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS day,
       count(*) AS links,
       count(DISTINCT src_id) AS sources,
       count(*) FILTER (WHERE dst_id IS NULL) AS unresolved,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(crawled_at) > 86400000000) AS late
FROM (SELECT DISTINCT ON (link_id) * FROM web_links)
GROUP BY 1
