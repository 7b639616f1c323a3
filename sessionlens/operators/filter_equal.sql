WITH
-- include: _enriched
SELECT * FROM enriched WHERE professional = 'teacher'
