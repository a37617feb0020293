"""Column expressions for client IP addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number from 0 to 255 without leading zeros.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def subnet(ip: Column) -> Column:
    """Return the /24 subnet, such as ``10.1.2.0/24``, or ``other`` if ``ip`` is not valid IPv4."""
    is_ipv4 = ip.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")
    cidr_block = F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))
    return F.when(is_ipv4, cidr_block).otherwise("other")
