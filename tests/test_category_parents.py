"""Parents of new categories (made-up shops)."""

from vitrine.plans import catalog as C
from vitrine.plans import category_parents as P
from vitrine.sources.catalog import open_store

ROW = "category_id long, name string, url string, canonical_url string, parent_id long, level int, breadcrumb_path string"


def rows(spark, *found):
    return spark.createDataFrame([(i, n, u, u.split("#")[0], None, lv, p) for i, n, u, lv, p in found], ROW)


def test_new_categories_lie_below_known_and_new_ones(spark):
    known = rows(spark, (9, "TV late", "https://h/tivi#b", 5, "Late"), (2, "Tivi", "https://h/tivi#a", 2, "All > Tivi"))
    new = rows(
        spark,
        (101, "Oled", "https://h/tivi/oled", 1, "Oled"),
        (102, "Big", "https://h/tivi/oled/big?size=9/7", 1, "Big"),
        (103, "Fans", "https://h/fans", 1, "Fans"),
        (104, "Small", "https://h/fans/small", 1, "Small"),
        (105, "Lost", "https://h/none/lost", 1, "Lost"),
        (106, "Other shop", "https://i/tivi/oled", 1, "Other shop"),
        (100, "Fans too", "https://h/fans#z", 1, "Fans too"),
    )
    got = {r.category_id: (r.parent_id, r.parent_url, r.level, r.breadcrumb_path) for r in P.placed(known, new).collect()}
    assert got == {
        101: (2, "https://h/tivi#a", 3, "All > Tivi > Oled"),
        102: (101, "https://h/tivi/oled", 4, "All > Tivi > Oled > Big"),
        103: (None, None, 1, "Fans"),
        104: (103, "https://h/fans", 2, "Fans > Small"),
        105: (None, None, 1, "Lost"),
        106: (None, None, 1, "Other shop"),
        100: (None, None, 1, "Fans too"),
    }
    assert P.placed(known, new.limit(0)).count() == 0


def test_paths_of_any_depth_beside_cycles(spark):
    chain = [(i, i - 1 if i else None, str(i)) for i in range(21)]
    cycle = [(100, 102, "a"), (101, 100, "b"), (102, 101, "c"), (103, 100, "below"), (104, 104, "self")]
    got = {r.node: r for r in C.root_paths(spark.createDataFrame(chain + cycle, "node long, up long, name string")).collect()}
    assert all(got[i].names == [str(n) for n in range(i + 1)] and got[i].top == 0 and not got[i].in_cycle for i in range(21))
    assert all(got[i].in_cycle for i in range(100, 105))


def test_stored_categories_keep_their_places(spark, sf001, tmp_path):
    first = sorted(map(tuple, P.link_category_parents(spark, sf001, str(tmp_path)).collect()))
    read = lambda: sorted(map(str, open_store(spark, "categories", str(tmp_path)).read("categories").collect()))
    stored = read()
    assert first
    assert sorted(map(tuple, P.link_category_parents(spark, sf001, str(tmp_path)).collect())) == first
    assert read() == stored
