WITH
-- include: _enriched
SELECT * FROM enriched WHERE professional IN ('teacher', 'nurse', 'engineer')
