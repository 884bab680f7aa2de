"""People under several ids and suggested categories, against plain Python and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from comparing import data_dir
from layerhouse.plans import loads
from layerhouse.plans.categories import suggest_product_categories, suggested_categories
from layerhouse.plans.people import same_people
from layerhouse.plans.silver import DEFAULT_AS_OF, DEFAULT_LOAD_TS
from layerhouse.sources.tables import read_table
from layerhouse.warehouse import Warehouse

CUSTOMER = "customer_id long, first_name string, last_name string, birthdate date"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def test_people_match_all_pairs(spark):
    draw = random.Random(5)
    # Made-up names over few letters, so that many are one edit apart, some only through others.
    rows = [(i - 40, "".join(draw.choices("aBé", k=draw.randint(1, 4))), "".join(draw.choices("ab|", k=draw.randint(1, 5))),
             dt.date(1990, 1, draw.randint(1, 6))) for i in range(160)]
    person = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for i, f, l, born in rows:
            for j, g, m, other in rows:
                if born == other and person[j] < person[i] and _one_edit(f"{f} {l}".lower(), f"{g} {m}".lower()):
                    person[i], changed = person[j], True
    sizes = {p: list(person.values()).count(p) for p in person.values()}
    want = sorted((i, p, sizes[p]) for i, p in person.items() if sizes[p] > 1)
    odd = [(None, "a", "b", rows[0][3]), (900, None, "b", rows[0][3]), (901, "a", "b", None)]
    got = sorted(map(tuple, same_people(spark.createDataFrame(rows + odd, CUSTOMER)).collect()))
    assert got == want and len({p for _, p, _ in want}) > 5


def test_extra_letters_do_not_link_through_a_name_nobody_has(spark):
    # Made-up names: both give "ann lee" without one letter, but are two edits apart.
    born = dt.date(1980, 5, 5)
    two = [(1, "Anna", "Lee", born), (2, "Ann", "Leeb", born)]
    assert same_people(spark.createDataFrame(two, CUSTOMER)).count() == 0
    assert same_people(spark.createDataFrame([*two, (3, "ANN", "LEE", born)], CUSTOMER)).count() == 3
    assert same_people(spark.createDataFrame([], CUSTOMER)).count() == 0


PRODUCT = "product_key long, product_number string, category string, product_name string, cost int, product_line string, start_date date"


def test_a_product_never_votes_for_itself(spark):
    def suggested(category):
        rows = [(1, "p", category, "Swift Bike", 900, "Road", None), (2, "p", category, "Swift Bike", 900, "Road", None),
                (3, "q", "Cycles", "Comet Bike", 800, "Road", None), (4, "r", "Gear", "Comet Bag", 20, None, None), (5, None, None, None, None, None, None)]
        return {r.product_key: r.suggested_category for r in suggested_categories(spark.createDataFrame(rows, PRODUCT)).collect()}

    found = suggested("Parts")
    assert found[1] == found[2] == "Cycles" and found[5] is not None
    assert suggested("Gear")[1] == suggested(None)[1] == "Cycles"
    alone = spark.createDataFrame([(1, "p", "Gear", "Bag", 1, None, None)], PRODUCT)
    assert [tuple(r) for r in suggested_categories(alone).collect()] == [(1, "Gear", None)]


def test_most_known_categories_are_suggested(spark):
    known = [r for r in suggest_product_categories(spark, data_dir("sf0.1")).collect() if r.category]
    assert len(known) >= 500 and sum(r.category == r.suggested_category for r in known) >= 0.9 * len(known)


def test_failed_deliveries_leave_gold_as_it_was(spark, scratch_dir):
    lines = read_table(spark, data_dir("sf0.001"), loads.EXTRACT_LINES)
    order = loads.deliveries(loads.parse_lines(lines))
    broken = [d.name for d in order if d.loadable][-1]
    # The last delivery that would load is made to lack a file.
    lines.where(f"delivery != '{broken}' or file != '{loads.FILE_OF_TABLE['erp_loc_a101']}'").write.parquet(f"{scratch_dir}/in/extract_lines.parquet")
    rows = [tuple(r) for r in loads.delivery_refresh_history(spark, f"{scratch_dir}/in", f"{scratch_dir}/wh").collect()]
    assert [r[:2] for r in rows] == [(d.name, "loaded" if d.loadable and d.name != broken else "failed") for d in order]
    before = (0, 0, 0, 0)
    for _, status, *held in rows:
        assert status == "loaded" or tuple(held) == before
        before = tuple(held)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    assert wh.audit_log().where(f"status = 'failed' and error like '%{broken} has no %'").count() > 0
    # The last loaded delivery alone gives the same warehouse: nothing of an earlier one is left.
    last = [r for r in rows if r[1] == "loaded"][-1]
    assert wh.read(loads.GOLD, "fact_sales").count() == last[4]
    alone = Warehouse(spark, f"{scratch_dir}/alone")
    gold = loads.refresh_from_bronze(alone, loads.load_delivery(alone, lines, last[0], publish=False), DEFAULT_AS_OF, DEFAULT_LOAD_TS)
    assert tuple(gold.rows[t] for t in loads.GOLD_TABLES) == last[2:5]
