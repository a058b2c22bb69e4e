"""Random order lines: Spark's parse equals a plain-Python reading of the rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesflow.operators.deliveries import parse_lines
from salesflow.schemas import ORDER_MSGS

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected(line):
    """Parse one line by the rules, without Spark (test oracle)."""
    if line is None:
        return ("null_value", None)
    tokens = [t for t in line.replace("\r", "").replace("\n", "").split("\t") if t]
    if len(tokens) < 4:
        return ("too_few_fields", None)
    token = tokens[1].strip(" ")
    if not NUMBER.fullmatch(token):
        return ("bad_amount", None)
    try:
        amount = Decimal(token).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return ("bad_amount", None)
    if abs(amount) >= Decimal(10) ** 16:
        return ("bad_amount", None)
    return (None, (tokens[0], amount, tokens[2], tokens[3]))


amounts = st.one_of(
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
    st.sampled_from(["NaN", "Infinity", "abc", "5.2d", "12,50", "1e16", "", " ", ".5", "5.",
                     "１２.5", "9999999999999999.99", "-0.005"]))
fields = st.text(alphabet="0123456789-:/ aZ", min_size=0, max_size=6)
noise = st.sampled_from(["", "\t", "\r\n", "\n", "\tx"])


@st.composite
def lines(draw):
    if draw(st.integers(0, 20)) == 0:
        return None
    parts = [draw(fields), draw(amounts), draw(fields), draw(fields)]
    parts = parts[:draw(st.integers(2, 4))]
    return draw(noise) + "\t".join(parts) + draw(noise)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=40, max_size=80))
def test_parse_matches_rules(spark, batch):
    rows = [(1, 1, 0, i, None, None, v) for i, v in enumerate(batch)]
    got = parse_lines(spark.createDataFrame(rows, ORDER_MSGS)).orderBy("kafka_offset").collect()
    for row, line in zip(got, batch):
        reason, fields_ = expected(line)
        assert row.reason == reason, (line, row.reason)
        if reason is None:
            assert (row.order_id, row.order_amt, row.create_date, row.province_id) == fields_, line
