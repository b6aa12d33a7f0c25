"""IPv4 address helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _parts(ip: Column) -> list[Column]:
    parts = F.split(ip, r"\.", -1)
    return [F.try_element_at(parts, F.lit(i)).try_cast("bigint") for i in range(1, 5)]


def is_dotted_ipv4(ip: Column) -> Column:
    """True for four decimal parts of 0 to 255 separated by dots; false otherwise (also for null)."""
    shape = F.coalesce(ip.rlike(_DOTTED), F.lit(False))
    in_range = None
    for part in _parts(ip):
        cond = F.coalesce(part <= 255, F.lit(False))
        in_range = cond if in_range is None else (in_range & cond)
    return shape & in_range


def ipv4_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted IPv4 address, null for anything else."""
    a, b, c, d = _parts(ip)
    number = a * F.lit(16777216) + b * F.lit(65536) + c * F.lit(256) + d
    return F.when(is_dotted_ipv4(ip), number)
