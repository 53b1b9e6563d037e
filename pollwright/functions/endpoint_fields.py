"""SQL expressions that interpret the fields of an endpoint row."""

ENABLED = "metastat IS DISTINCT FROM 'invalid'"
PARENT = "nullif(metaref, '-')"
IS_ROOT = "(metaref IS NULL OR metaref = '-')"
IS_CHILD = "metaref <> '-'"
METHOD = "if(method = 'POST', 'POST', 'GET')"
HOST = "if(contains(url, '://'), lower(regexp_extract(url, '://([^/:?#]*)')), NULL)"

# Default values for missing fields.
DEFAULTS = {
    "metaref": "-",
    "metastat": "valid",
    "method": "GET",
    "schedule": 0,
    "headers": "-",
    "params": "-",
}
