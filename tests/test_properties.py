"""Property checks: rendering access events as lines and parsing them back is the identity."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from logmill.operators.access import structure_access_log
from tests.conftest import lines_df

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
token = st.text(alphabet=st.characters(blacklist_characters=' "\r\n', blacklist_categories=("Cs",)),
                min_size=1, max_size=12)
quoted = st.text(alphabet=st.characters(blacklist_characters='"\r\n', blacklist_categories=("Cs",)),
                 max_size=20).filter(lambda s: s != "-" and not s.endswith(" "))
records = st.fixed_dictionaries({
    "ip": token, "ident": token, "auth": token,
    "t": st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
    "offset": st.integers(min_value=-12 * 60, max_value=14 * 60).map(lambda m: m - m % 15),
    "verb": st.sampled_from(["GET", "POST", "HEAD"]), "target": token,
    "version": st.sampled_from(["1.0", "1.1", "2"]),
    "status": st.integers(min_value=100, max_value=599),
    "bytes": st.one_of(st.none(), st.integers(min_value=0, max_value=2 ** 40)),
    "referrer": quoted, "agent": quoted,
})


def render(r) -> str:
    sign = "+" if r["offset"] >= 0 else "-"
    off = f"{sign}{abs(r['offset']) // 60:02d}{abs(r['offset']) % 60:02d}"
    ts = f"{r['t'].day:02d}/{MONTHS[r['t'].month - 1]}/{r['t'].year:04d}:{r['t'].strftime('%H:%M:%S')} {off}"
    size = "-" if r["bytes"] is None else str(r["bytes"])
    return (f'{r["ip"]} {r["ident"]} {r["auth"]} [{ts}] "{r["verb"]} {r["target"]} HTTP/{r["version"]}" '
            f'{r["status"]} {size} "{r["referrer"]}" "{r["agent"]}"')


@settings(max_examples=8, deadline=None)
@given(st.lists(records, min_size=1, max_size=40))
def test_render_then_parse_is_identity(spark, batch):
    rows = structure_access_log(lines_df(spark, [render(r) for r in batch])).orderBy("line_id").collect()
    assert len(rows) == len(batch)
    for r, p in zip(batch, rows):
        assert p["tags"] == []
        expected_time = r["t"].replace(microsecond=0) - dt.timedelta(minutes=r["offset"])
        assert p["event_time"] == expected_time
        assert (p["clientip"], p["verb"], p["request"], p["httpversion"]) == (
            r["ip"], r["verb"], r["target"], r["version"])
        assert p["response"] == r["status"] and p["bytes"] == r["bytes"]
        assert p["ident"] == (None if r["ident"] == "-" else r["ident"])
        assert p["referrer"] == r["referrer"] and p["agent"] == r["agent"]
