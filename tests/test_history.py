"""Versions of airport members."""

from __future__ import annotations

from airmart.plans import loader
from airmart.plans.history import update_airport_history
from airmart.schemas import TABLE_SCHEMAS

LIST = "iata_code string, airport_name string, city string, list_position long"
# Made-up members.
MEMBERS = [
    (1, "AAA", "Old Field", "Town", "Tavaria"),
    (2, "bbb", None, None, None),
    (3, "CCC", "Same", "Same", None),
    (5, "DDD", "Kept", "Kept", "Velmoria"),
    (6, "EEE", "Not listed", None, None),
]
LISTED = [
    ("aaa", "New Field", None, 1),
    ("AAA", "Second entry", "Elsewhere", 2),
    ("BBB", "Named", "Town", 3),
    ("CCC", "Same", "Same", 4),
    ("DDD", None, None, 5),
    ("ZZZ", "No member", None, 6),
    (None, "No code", None, 7),
]


def _update(spark, root, listed, members=None):
    store = loader.TableStore(spark, root)
    if members is not None:
        store.write("dim_airport", spark.createDataFrame(members, TABLE_SCHEMAS["dim_airport"]), "members")
    store.write("stg_airports", spark.createDataFrame(listed, LIST), f"list-{len(listed)}-{hash(str(listed))}-{members is None}")
    return sorted(map(tuple, update_airport_history(store).collect()))


def test_versions(spark, scratch):
    root = f"{scratch}/wh"
    first = [
        (1, 1, "AAA", "Old Field", "Town", "Tavaria", False),
        (1, 2, "AAA", "New Field", "Town", "Tavaria", True),
        (2, 1, "bbb", None, None, None, False),
        (2, 2, "bbb", "Named", "Town", None, True),
        (3, 1, "CCC", "Same", "Same", None, True),
        (5, 1, "DDD", "Kept", "Kept", "Velmoria", True),
        (6, 1, "EEE", "Not listed", None, None, True),
    ]
    assert _update(spark, root, LISTED, MEMBERS) == first
    assert _update(spark, root, LISTED) == first  # the same list adds nothing

    # A later list changes one name by an accent only; the dimension shows it.
    later = _update(spark, root, [("CCC", "Sáme", None, 1)])
    assert later == sorted([*[r for r in first if r[0] != 3], (3, 1, "CCC", "Same", "Same", None, False), (3, 2, "CCC", "Sáme", "Same", None, True)])
    shown = {r.airport_key: r.airport_name for r in loader.TableStore(spark, root).read("dim_airport").collect()}
    assert shown == {1: "New Field", 2: "Named", 3: "Sáme", 5: "Kept", 6: "Not listed"}
