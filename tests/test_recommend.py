"""Category recommendations: their rules, and how often users later follow them."""

from __future__ import annotations

import os

from oracle import duck
from cellforge.plans.recommend import category_recommend_job

CLICKED = "SELECT DISTINCT userid, category FROM user_click_order JOIN category_dim USING (category) WHERE userid IS NOT NULL AND click > 0 AND data_dt"


def test_recommendations_are_new_and_followed(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    con = duck(folder)
    history, later = (set(con.execute(f"{CLICKED} {days} '2026-08-15'").fetchall()) for days in ("<=", ">"))
    names = dict(con.execute("SELECT category, cate_name FROM category_dim").fetchall())
    found: dict[str, list] = {}
    for row in sorted(category_recommend_job(spark, folder).collect()):
        assert row.cate_name == names[row.category] and (row.userid, row.category) not in history
        found.setdefault(row.userid, []).append(row)
    candidates = {category for _, category in history}
    seen: dict[str, int] = {}
    for user, _ in history:
        seen[user] = seen.get(user, 0) + 1
    assert set(found) == {user for user, count in seen.items() if count < len(candidates)}
    for user, rows in found.items():
        assert [row.rnk for row in rows] == list(range(1, min(5, len(candidates) - seen[user]) + 1))
        assert len({row.category for row in rows}) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    new = {(user, category) for user, category in later - history if user in found and category in candidates}
    followed = {user for user, category in new if category in {row.category for row in found[user]}}
    print("followed", len(followed), "of", len({user for user, _ in new}))
    assert len(followed) >= 0.4 * len({user for user, _ in new})
