"""Canonicalize URLs so that equivalent URLs share one key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    trim,
    when,
)

# Regex matching the names of query parameters used only for visitor tracking.
TRACKING_PARAMETERS = r"utm_[^=]*|fbclid|gclid|msclkid"

# Captures scheme, authority (without userinfo), path and query. Based on RFC 3986, appendix B.
_URL_PATTERN = (
    r"(?s)\A\s*(?:([^:/?#]+)://(?:[^/?#]*@)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical key for ``url``, or null if it is null or blank.

    The key ignores the fragment, userinfo, scheme and host case, a leading ``www.``, default ports,
    HTTP versus HTTPS, an empty path versus ``/``, tracking parameters and query parameter order.
    """
    scheme, authority, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    scheme = regexp_replace(lower(scheme), r"\Ahttps\z", "http")
    host = regexp_replace(lower(authority), r"\Awww\.|\.?(:80|:443|:)?\z", "")
    parameters = F.filter(
        split(query, "&"),
        lambda pair: ~pair.rlike(rf"\A(({TRACKING_PARAMETERS})(=.*)?)?\z"),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(
        scheme, lit("://"), host, coalesce(nullif(path, lit("")), lit("/"))
    )
    return when(trim(url) != "", concat_ws("?", base_url, query))
