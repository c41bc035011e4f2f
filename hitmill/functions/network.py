"""Column expressions for IP addresses and CIDR ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.text import ColumnOrName, after, as_column, full_match

ADDRESS_BITS = 32

_OCTET_PATTERN = r"(?:[01]?\d?\d|2[0-4]\d|25[0-5])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def ipv4_number(address: ColumnOrName) -> Column:
    """Convert a dotted IPv4 address to an integer; IPv6, hostnames and malformed input are null."""
    octets = F.split(address, r"\.")
    ip_number = sum(
        F.get(octets, i).try_cast("long") * 256 ** (3 - i) for i in range(4)
    )
    return F.when(full_match(address, _IPV4_PATTERN), ip_number)


def mask_ip(address: ColumnOrName) -> Column:
    """Mask all but the first three IPv4 octets or IPv6 groups; return null for other input."""
    masked_ipv4 = F.concat(F.substring_index(address, ".", 3), F.lit(".0"))
    ipv6_prefix = F.nullif(
        F.regexp_extract(address, r"^(?:[0-9A-Fa-f]{1,4}:){3}", 0), F.lit("")
    )
    return F.when(full_match(address, _IPV4_PATTERN), masked_ipv4).otherwise(
        F.concat(ipv6_prefix, F.lit(":"))
    )


def prefix_length(cidr: ColumnOrName) -> Column:
    """Extract the prefix length (0 to 32) from `a.b.c.d/length`, or null if missing or invalid."""
    length = after(cidr, "/")
    return F.when(full_match(length, r"[0-2]?\d|3[0-2]"), length.try_cast("int"))


def network_prefix(ip_number: ColumnOrName, length: ColumnOrName) -> Column:
    """Return the first `length` bits of an address, shared by all addresses in its CIDR range."""
    return F.call_function(
        "shiftright", as_column(ip_number), ADDRESS_BITS - as_column(length)
    )
