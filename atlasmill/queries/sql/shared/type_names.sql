type_names(type, json_type) AS (
    VALUES ('NULL', 'null'), ('BOOLEAN', 'boolean'), ('VARCHAR', 'string'), ('ARRAY', 'array'),
        ('OBJECT', 'object'), ('BIGINT', 'number'), ('UBIGINT', 'number'), ('DOUBLE', 'number')
)
