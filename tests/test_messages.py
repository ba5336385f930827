"""Every record is either a click or set aside; the messages are made up for the test, most of them broken on purpose."""

from __future__ import annotations

import pytest

from tidemark import reports

from .tables import record, write_records

CLICK = '{"id":"a","url":"/","ts":7}'
VALID = [CLICK, f" {CLICK}\n", CLICK.replace(",", ",\n"), '{"ts":"7","id":12345678901234567890123,"url":"","x":[1,2]}']
BROKEN = [
    None, "", " ", "null", "7", "[]", f"[{CLICK}]", f"{CLICK} trailing", f"{CLICK}, 1", f"{CLICK},{CLICK}", f"{CLICK}{CLICK}", f"{CLICK},null",
    f"{CLICK},", f"{CLICK}]", f"{CLICK}] x", f"{CLICK},0] x", f"{CLICK}, {len(CLICK) + 4}", CLICK[:-1], b"\xff" + CLICK.encode(), '{"id":"a"}',
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("messages"))
    write_records(path, [record("a", value, n, n) for n, value in enumerate(VALID + BROKEN)])
    return path


def test_no_record_is_lost_between_decoder_and_quarantine(spark, folder):
    clicks = {r["offset"] for r in reports.parse_json_clicks(spark, folder).where("not bad").collect()}
    aside = {r["offset"] for r in reports.bad_click_quarantine(spark, folder).collect()}
    assert clicks == set(range(len(VALID))) and aside == set(range(len(VALID), len(VALID) + len(BROKEN)))
