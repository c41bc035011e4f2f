"""Column expressions for HTTP requests, routes, status codes and response sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.text import (
    ColumnOrName,
    as_column,
    ascii_lower,
    full_match,
    split_part,
)

NO_FILE_TYPE = "(none)"


def verb(request: ColumnOrName) -> Column:
    """Extract the HTTP method: the text before the first space in `VERB route?query HTTP/x`."""
    return split_part(request, " ", 0)


def target(request: ColumnOrName) -> Column:
    """Extract `route?query`; null if there is no space, empty if two spaces follow the method."""
    second_token = F.substring_index(F.substring_index(request, " ", 2), " ", -1)
    return F.when(as_column(request).contains(" "), second_token)


def route(request: ColumnOrName) -> Column:
    """Extract the request target without its query string."""
    return split_part(target(request), "?", 0)


def is_page(path: ColumnOrName) -> Column:
    """Check whether a route is a page: an absolute path with `.html`, `.php` or no extension."""
    path = as_column(path)
    has_extension = F.substring_index(path, "/", -1).contains(".")
    return path.startswith("/") & (
        ~has_extension | path.endswith(".html") | path.endswith(".php")
    )


def file_type(path: ColumnOrName) -> Column:
    """Return the lowercase file extension (1 to 5 alphanumeric characters), or `(none)`."""
    extension = F.substring_index(path, ".", -1)
    has_extension = as_column(path).contains(".") & full_match(
        extension, "[A-Za-z0-9]{1,5}"
    )
    return F.when(has_extension, ascii_lower(extension)).otherwise(NO_FILE_TYPE)


def route_template(path: ColumnOrName) -> Column:
    """Replace numeric path segments with `{id}` and long hexadecimal ones with `{token}`."""
    # Prepend a slash so every segment follows one, which avoids a slow regex lookbehind.
    template = F.concat(F.lit("/"), path)
    template = F.regexp_replace(template, r"/\d++(?![^/])", "/{id}")
    template = F.regexp_replace(template, r"/[0-9A-Fa-f]{16,}+(?![^/])", "/{token}")
    return F.substr(template, F.lit(2))


def referrer_host(referrer: ColumnOrName) -> Column:
    """Extract the lowercase host of an HTTP(S) URL without `www.`, or null for other input."""
    host = F.regexp_extract(referrer, r"^(?i)https?://(?:www\.)?+([^:/?#]*+)", 1)
    return F.nullif(ascii_lower(host), F.lit(""))


def referrer_route(referrer: ColumnOrName) -> Column:
    """Extract the path of an absolute URL without its query or fragment, defaulting to `/`."""
    return F.concat(
        F.lit("/"), F.regexp_extract(referrer, r"://[^/?#]*+/?([^?#]*+)", 1)
    )


def status_code(status: ColumnOrName) -> Column:
    """Parse the status as an integer, or null if it is not exactly three digits."""
    return F.when(full_match(status, r"\d{3}"), as_column(status).try_cast("int"))


def has_status(status: ColumnOrName, code: int) -> Column:
    """Check whether the status, parsed as an integer, equals `code`; ` +0400` matches 400.

    The redundant `contains` filter can be pushed down to the Parquet scan, unlike the regex.
    """
    status = as_column(status)
    return status.contains(str(code)) & full_match(status, rf" *+\+?0*{code} *+")


def is_valid_status(status: ColumnOrName) -> Column:
    """Check whether the status is a three-digit code from 100 to 599."""
    return full_match(status, r"[1-5]\d\d")


def is_success_or_redirect(status: ColumnOrName) -> Column:
    """Check whether the status starts with 2 (success) or 3 (redirect)."""
    return as_column(status).startswith("2") | as_column(status).startswith("3")


def is_client_error(status: ColumnOrName) -> Column:
    """Check whether the status is a valid 4xx code."""
    return as_column(status).startswith("4") & is_valid_status(status)


def is_server_error(status: ColumnOrName) -> Column:
    """Check whether the status is a valid 5xx code."""
    return as_column(status).startswith("5") & is_valid_status(status)


def status_class(status: ColumnOrName) -> Column:
    """Classify the status as `1xx` to `5xx`, or `other` if it is invalid or null."""
    label = F.concat(F.substring(status, 1, 1), F.lit("xx"))
    return F.when(is_valid_status(status), label).otherwise("other")


def float_bytes(size: ColumnOrName) -> Column:
    """Parse the response size as a 32-bit float, or null for `-` and other non-numeric values."""
    size = as_column(size)
    # A failed cast throws internally, which is slow, so skip the 10% of lines with a dash here.
    return F.when(size != "-", size.try_cast("float"))


def exact_bytes(size: ColumnOrName) -> Column:
    """Parse the response size as a 64-bit integer, or null if it is not 1 to 18 digits."""
    return F.when(full_match(size, r"\d{1,18}"), as_column(size).try_cast("long"))
