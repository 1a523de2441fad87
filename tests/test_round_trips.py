"""Feeds and workbooks written out and read back."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from cashladder import schemas
from cashladder.plans.market import run_saved_market_refresh
from cashladder.sources import feeds


def test_json_feeds_read_with_fixed_schemas(spark, tmp_path):
    # Made-up feed downloads in the JSON-array layout the depository and bank publish.
    bonds = [
        {"cpcode": "UA4000000001", "fetched_at": "2025-01-10T09:00:00Z", "nominal": 1000, "auk_proc": 15.5,
         "pgs_date": "2026-02-11", "razm_date": "2024-02-14", "cptype": "DCP", "cpdescr": "note", "pay_period": 182,
         "val_code": "UAH", "emit_okpo": "1", "emit_name": "Treasury", "cptype_nkcpfr": "sovereign",
         "cpcode_cfi": "DB", "total_bonds": 1000,
         "payments": [{"pay_date": "2025-08-13", "pay_val": 77.5}, {"pay_date": "2026-02-11", "pay_val": 1077.5}]},
        {"cpcode": "XS0000000007", "cptype": "OZDP", "val_code": "USD", "payments": []},
    ]
    rates = [{"r030": 840, "txt": "US dollar", "rate": 41.2595, "cc": "USD", "exchangedate": "26.12.2025"}]
    (tmp_path / "register.json").write_text(json.dumps(bonds))
    (tmp_path / "rates.json").write_text(json.dumps(rates))
    reg = feeds.read_register_json(spark, str(tmp_path / "register.json"))
    assert reg.schema == schemas.BOND_REGISTER
    rows = feeds.read_securities(reg).orderBy("isin").collect()
    assert [r.isin for r in rows] == ["UA4000000001", "XS0000000007"]
    assert rows[0].maturity_date == dt.date(2026, 2, 11) and rows[0].payments[1].pay_val == Decimal("1077.50")
    fx = feeds.read_fx_rates(feeds.read_fx_json(spark, str(tmp_path / "rates.json"))).collect()
    assert fx[0].rate == Decimal("41.2595") and fx[0].rate_date == dt.date(2025, 12, 26)


def test_later_saved_download_wins_without_recorded_times(spark, tmp_path):
    # Made-up downloads; the file with the smaller total is the later one.
    for name, modified, total, value in (("a", 1_735_800_000, 5, "1100"), ("b", 1_735_700_000, 9, "1050")):
        bond = {"cpcode": "UA4000000001", "nominal": 1000, "auk_proc": 15.5, "pgs_date": "2026-02-11", "cptype": "DCP",
                "razm_date": "2024-02-14", "val_code": "UAH", "total_bonds": total,
                "payments": [{"pay_date": "2026-02-11", "pay_val": value}]}
        path = tmp_path / "register" / f"{name}.json"
        path.parent.mkdir(exist_ok=True)
        path.write_text(json.dumps([bond]))
        os.utime(path, (modified, modified))
    (tmp_path / "rates.json").write_text(json.dumps([{"r030": 840, "rate": 41.2, "cc": "USD", "exchangedate": "26.12.2024"}]))
    flows = run_saved_market_refresh(
        spark, str(tmp_path / "register"), str(tmp_path / "rates.json"), str(tmp_path / "out"), dt.date(2025, 1, 10)
    )
    assert [(r.isin, r.pay_val) for r in flows.collect()] == [("UA4000000001", Decimal("1100.00"))]
