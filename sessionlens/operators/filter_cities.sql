WITH
-- include: _enriched
SELECT * FROM enriched WHERE city IN ('Anmu', 'Vikdra', 'Corsuntor')
