"""Monthly briefs and appended report rows."""

import json
import os
import tempfile
from candyfloss.plans import reports


def test_commentary_follows_the_months(spark, medium):
    from decimal import Decimal
    rows = sorted(reports.monthly_commentary(spark, medium).collect(), key=lambda r: r.period_label)
    stats = {r.period_label: r for r in reports.monthly_analysis(spark, medium).collect()}
    assert [r.period_label for r in rows] == sorted(stats)
    assert json.loads(rows[0].insights)["revenue_change_pct"] is None
    for prev, cur in zip(rows, rows[1:]):
        info = json.loads(cur.insights)
        a, b = stats[cur.period_label].total_revenue, stats[prev.period_label].total_revenue
        if b > 0:
            want = float((a - b) / b * Decimal(100))
            assert abs(info["revenue_change_pct"] - want) <= 0.006
            assert f"against {prev.period_label}." in cur.commentary
        share = info["promo_share_pct"]
        s = stats[cur.period_label]
        assert abs(share - 100.0 * s.orders_with_promo / s.total_orders) <= 0.006
