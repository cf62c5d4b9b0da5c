"""Test matching of misspelt retailer names and re-keyed products. Names and barcodes are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.builders import TODAY, day, frame, retailers, make_sale, sales
from tests.compare import assert_rows_equal
from tillwatch.operators import master_data
from tillwatch.operators.components import find_connected_components


def test_suggests_closest_retailer_name_within_market(spark):
    retailers_df = retailers(
        spark,
        (2, "XA", "Épi Mart", None),
        (1, "XA", "Épi Park", None),
        (3, "XB", "Other", None),
    )
    names = [
        "Épi Mart",
        "éPI MART",
        "éPI MART",
        "Épi Mark",
        "Épi Mart😀😀",
        "Épi M",
        "Other",
        None,
    ]
    sales_df = sales(spark, [make_sale(retailer_name=name) for name in names])
    assert_rows_equal(
        master_data.suggest_retailer_names(sales_df, retailers_df).drop(
            "market", "suggested_name"
        ),
        [
            ("éPI MART", 2, 2, 0),
            ("Épi Mark", 1, 1, 1),
            ("Épi Mart😀😀", 1, 2, 2),
            ("Épi M", 1, None, None),
            ("Other", 1, None, None),
        ],
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_item_key_conflicts_are_scoped_to_retailer(spark):
    rows = [
        make_sale(),
        make_sale(),
        make_sale(product="P2", day=None),
        make_sale(product="P3", retailer_id=11),
    ]
    conflicts_df = master_data.find_items_with_multiple_keys(
        sales(spark, [*rows, make_sale(product=None)])
    )
    assert_rows_equal(
        conflicts_df.select("prod_key", "product_count", "row_count", "first_date"),
        [("P1", 2, 2, day("2024-03-04")), ("P2", 2, 1, None)],
    )


def test_keys_are_linked_by_valid_barcodes_and_item_numbers_within_a_market(spark):
    barcode = "2000000000001"
    rows = [
        make_sale(product="c", ean_code=barcode, retailer_prod_id="1"),
        make_sale(
            product="b", ean_code=barcode, retailer_prod_id="2", day="2025-01-16"
        ),
        make_sale(product="D", ean_code="n/a", retailer_prod_id="2", day="2024-06-01"),
        make_sale(
            product="e", ean_code="n/a", retailer_prod_id="2", retailer_id=11, day=None
        ),
        make_sale(product="A", ean_code=barcode, market="XB", day=None),
    ]
    grouped = [("XA", key, "D", 3, day("2024-06-01")) for key in "cbD"]
    singletons = [("XA", "e", "e", 1, None), ("XB", "A", "A", 1, None)]
    assert_rows_equal(
        master_data.group_rekeyed_products(sales(spark, rows), TODAY),
        grouped + singletons,
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [(n, n + 1) for n in range(60)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(250, n) for n in range(200, 300)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]

    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(frame(spark, "node int, other int", edges)), expected
    )
