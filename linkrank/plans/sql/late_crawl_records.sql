-- Records that reached the table more than 24 hours after the page was fetched.
SELECT link_id, src_id, dst_id, crawled_at,
       (epoch_us(ingested_at) - epoch_us(crawled_at)) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT ON (link_id) * FROM web_links)
WHERE epoch_us(ingested_at) - epoch_us(crawled_at) > 86400000000
