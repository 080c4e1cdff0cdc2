-- One row per resolved crawl record with its UTC crawl day.
SELECT link_id, src_id, dst_id, crawled_at, ingested_at,
       CAST(timezone('UTC', crawled_at) AS DATE) AS crawl_day
FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)
