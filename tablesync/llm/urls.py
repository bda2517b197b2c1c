"""URL canonicalisation, so that URLs for the same page compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only for visitor tracking.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|gclid|fbclid|phpsessid|jsessionid)(=|$)"

_URL_PATTERN = r"^\s*(?i:https?://)(?:[^/?#]*@)?(?i:www\.)?([^/?#]*?)\.?(?::(?:80|443)?)?(?=[/?#]|\s*$)([^?#]*)\??([^#]*)"


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its lowercase host, path and sorted query parameters.

    The scheme, user info, `www.`, default port, trailing slash, tracking parameters and fragment are dropped.
    Returns null for anything other than an HTTP or HTTPS URL.
    """
    host, path, query = (
        F.trim(F.regexp_extract(url, _URL_PATTERN, group)) for group in (1, 2, 3)
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    canonical = F.concat(
        F.lower(host),
        F.rtrim(path, F.lit("/")),
        F.lit("?"),
        F.concat_ws("&", F.sort_array(parameters)),
    )
    return F.when(host != "", F.rtrim(canonical, F.lit("?")))
