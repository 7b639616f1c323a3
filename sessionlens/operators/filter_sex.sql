WITH
-- include: _enriched
SELECT * FROM enriched WHERE sex IN ('male', 'female')
