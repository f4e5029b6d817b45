-- The destination countries, with ISO code and subregion.
SELECT * FROM (VALUES
    ('MX', 'Mexico', 'North America'),
    ('GT', 'Guatemala', 'Central America'),
    ('HN', 'Honduras', 'Central America'),
    ('SV', 'El Salvador', 'Central America'),
    ('NI', 'Nicaragua', 'Central America'),
    ('CR', 'Costa Rica', 'Central America'),
    ('DO', 'Dominican Republic', 'Caribbean'),
    ('CO', 'Colombia', 'South America'),
    ('EC', 'Ecuador', 'South America'),
    ('PE', 'Peru', 'South America'),
    ('BR', 'Brazil', 'South America')
) listed(code, name, region)
