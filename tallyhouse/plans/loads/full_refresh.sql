-- The sales table rebuilt from the feed.
SELECT * FROM invoice_feed
