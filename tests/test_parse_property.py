"""Order-time parsing against a plain-Python reading of the same ISO-8601 shapes."""

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.functions import expressions as X

SHAPE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2})(:(\d{2})(\.(\d+))?)?(Z|([+-])(\d{2}):(\d{2}))?)?$")


def python_parse(text):
    """UTC instant of an accepted ISO-8601 text, in microseconds since the epoch, else None."""
    if text is None:
        return None
    m = SHAPE.match(text)
    if not m:
        return None
    year, month, day = int(m[1]), int(m[2]), int(m[3])
    hour, minute = int(m[5] or 0), int(m[6] or 0)
    second = int(m[8] or 0)
    micros = int((m[10] or "0")[:6].ljust(6, "0"))
    try:
        local = dt.datetime(year, month, day, hour, minute, second, micros, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if m[12]:
        oh, om = int(m[13]), int(m[14])
        if oh > 18 or om > 59:
            return None
        offset = dt.timedelta(hours=oh, minutes=om) * (1 if m[12] == "+" else -1)
        local -= offset
    return (local - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


two = st.integers(0, 99).map(lambda v: f"{v:02d}")
texts = st.one_of(
    st.builds(
        lambda y, mo, d, time, zone: f"{y:04d}-{mo}-{d}{time}{zone if time else ''}",
        st.integers(1900, 2100), st.sampled_from(["00", "01", "02", "06", "12", "13"]),
        st.sampled_from(["00", "01", "28", "29", "30", "31", "32"]),
        st.one_of(st.just(""),
                  st.builds(lambda h, mi: f"T{h}:{mi}", st.sampled_from(["00", "09", "23", "24"]), two),
                  st.builds(lambda h, mi, s, f: f"T{h}:{mi}:{s}{f}", st.sampled_from(["00", "13", "23", "24"]),
                            st.sampled_from(["00", "30", "59", "60"]), st.sampled_from(["00", "59", "60"]),
                            st.sampled_from(["", ".1", ".123", ".123456", ".1234567"]))),
        st.sampled_from(["", "Z", "+05:30", "-04:00", "+00:00", "+14:00"])),
    st.text(alphabet="0123456789-:TZ+. /", max_size=30),
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_matches_python(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    samples = []

    @settings(max_examples=400, suppress_health_check=list(HealthCheck), deadline=None)
    @given(texts)
    def collect(text):
        samples.append(text)

    try:
        collect()
        df = spark.createDataFrame([(t,) for t in samples], "t string")
        got = [r[0] for r in df.select(F.unix_micros(X.parse_order_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    mismatches = [(t, g, python_parse(t)) for t, g in zip(samples, got) if g != python_parse(t)]
    assert not mismatches, mismatches[:10]
    assert sum(g is not None for g in got) >= 40  # the sample holds plenty of valid times too
