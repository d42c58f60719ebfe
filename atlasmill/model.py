"""Star schema for countries: ten requested fields, five tables and twelve constraints."""

from atlasmill.spec import (
    FIRST_ELEMENT,
    FIRST_VALUE,
    Field,
    KeyedAttribute,
    Rule,
    StarSpec,
)

# Column names, column types, display labels and range constraints of the published tables.
CURRENCIES = KeyedAttribute(
    table="currencies",
    path="currencies",
    code=Field("currency_code", "varchar(3)"),
    members=(
        Field("currency_name", "varchar(50)", "name"),
        Field("currency_symbol", "varchar(15)", "symbol"),
    ),
    label="Currencies",
)

LANGUAGES = KeyedAttribute(
    table="languages",
    path="languages",
    code=Field("language_code", "varchar(3)"),
    members=(Field("language_name", "varchar(50)"),),
    label="Languages",
)

COUNTRIES = StarSpec(
    entity="countries",
    key=Field("country_code", "int", "ccn3"),
    fields=(
        Field("country_name", "varchar(100)", "name.common", label="Country Name"),
        Field(
            "official_country_name",
            "text",
            "name.official",
            label="Official Country Name",
        ),
        Field(
            "capital",
            "varchar(100)",
            "capital",
            FIRST_ELEMENT,
            label="Capital",
            placeholder="N/A",
        ),
        Field("region", "varchar(50)", "region", label="Region"),
        Field("flag_url", "text", "flags.png"),
        Field("area", "decimal(12,2)", "area", label="Area"),
        Field("population", "bigint", "population", label="Population"),
        Field("gini", "decimal(4,2)", "gini", FIRST_VALUE, label="GINI"),
    ),
    attributes=(CURRENCIES, LANGUAGES),
    rules=(
        Rule("chk_area_positive", "area", "area > 0"),
        Rule("chk_population_positive", "population", "population >= 0"),
        Rule("chk_gini_range", "gini", "gini BETWEEN 0 AND 100"),
    ),
    cluster_by="region",
    order_by="population",
)
