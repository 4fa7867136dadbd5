"""Generated feeds: framing and cleaning agree with the plain-Python rules for any content."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import feeds
import loader_reference
from feedloom.sources.inbox import FeedInbox

# Field texts drawn from characters that stress the rules: delimiters' neighbours, CR/LF, '#', quotes.
FIELD = st.text(alphabet=st.sampled_from(list("ab #\"'\r\n\t|9- ") + ["é", "日"]), max_size=6)
RECORD = st.lists(FIELD, min_size=0, max_size=5).map(lambda fs: "\x01".join(fs))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(RECORD, max_size=8), end=st.sampled_from(["\x02", "\x02\n", "\x02\r\n"]),
       last=st.booleans(), legacy=st.booleans())
def test_cleaning_matches_rules(spark, records, end, last, legacy):
    header = ["#id\x01name\x01n", "#primaryKey:id", "#dbTypes:TEXT\x01TEXT\x01TEXT", "#exportMode:FULL"]
    prefix = "/inbox/ready/legacy/" if legacy else "/inbox/ready/"
    content = feeds.feed(header + records, end=end, last=last)
    inbox = FeedInbox(feeds.listing(spark, [(prefix + "2026-01-10/a/item", content)]), feeds.settings(spark))
    got = sorted((r["record_no"], tuple(r["vals"])) for r in inbox.staged.collect())

    rules = next(s for s in feeds.SETTINGS if s[0] == prefix)
    pieces = loader_reference.frame(content.decode(), "\x02")
    want = []
    for no, rec in enumerate(pieces[4:], start=5):
        if rec.startswith("#"):
            continue
        if rules[5]:
            rec = rec.split("#", 1)[0]
        if loader_reference.is_blank(rec):
            continue
        fields = rec.split("\x01")
        if len(fields) > 3:
            continue
        vals = [fields[i] if i < len(fields) else None for i in range(3)]
        want.append((no, tuple(None if v is not None and v in rules[4] else v for v in vals)))
    assert got == sorted(want)
