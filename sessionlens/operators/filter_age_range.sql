WITH
-- include: _enriched
SELECT * FROM enriched WHERE age BETWEEN 20 AND 40
