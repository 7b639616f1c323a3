WITH
-- include: _enriched
SELECT * FROM enriched
