"""Damaged text restored from sound versions, and supplier names matched to vendors."""

from harmonia.operators.matching import match_suppliers_to_vendors
from harmonia.operators.repair import damaged_text_repairs, restore_cells
from tests.compare import bag

SCHEMA = "O8_PART_NO string, PLANT_CODE string, MATERIAL_DESC string, note int"
COLUMNS = ["O8_PART_NO", "PLANT_CODE", "MATERIAL_DESC"]

# Damaged texts made up for the test.
ROWS = [
    ("1", None, "GR??E 2", 1), ("1", None, "GR??E 2", 1), ("1", None, "GRÖßE 2", 2), ("1", None, "GRÖßE 3", 3),
    ("1", "A", "GR??E 2", 4),                                   # another plant has no sound version
    ("2", "A", "5?m", 5), ("2", "A", "5µm", 6), ("2", "A", "5nm", 7),   # two candidates
    ("3", "A", "???", 8), ("3", "A", "a\nb", 9), ("3", "A", "", 10),
    ("4", "A", "?x", 11), ("4", "A", "\U0001F600x", 12),          # one character outside the basic plane
    (None, "A", "?", 13), (None, "A", "b", 14),
]


def test_only_certain_repairs_are_made(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    repairs = damaged_text_repairs(rows, COLUMNS)
    assert bag(repairs.drop("column_name").collect()) == bag([
        ("1", None, "GR??E 2", 2, 1, "GRÖßE 2"), ("1", "A", "GR??E 2", 1, 0, None), ("2", "A", "5?m", 1, 2, None),
        ("3", "A", "???", 1, 1, "a\nb"), ("4", "A", "?x", 1, 1, "\U0001F600x")])
    restored = {("1", None, "GR??E 2"): "GRÖßE 2", ("3", "A", "???"): "a\nb", ("4", "A", "?x"): "\U0001F600x"}
    expected = [(p, w, restored.get((p, w, d), d), n) for p, w, d, n in ROWS]
    assert bag(restore_cells(rows, repairs, COLUMNS).collect()) == bag(expected)


def test_names_match_by_shared_pieces(spark):
    materials = spark.createDataFrame(
        [(None, "Nordhafen GmbH"), ("9", "NORD-HAFEN  gmbh."), ("9", "Nordhaven GmbH"), ("9", "ab"), ("9", None), ("1", "Nordhafen GmbH")],
        "O8_SUPPLIER_CODE string, O8_SUPPLIER_NAME string")
    vendors = spark.createDataFrame(
        [("2", "Nordhafen GmbH"), ("1", "nordhafen gmbh"), ("1", "Nordhafen GmbH"), ("0", "ab"), ("0", None), (None, "Nordhafen GmbH")],
        "VENDOR_OR_CREDITOR_ACCOUNT_NO string, VENDOR_NAME_1 string")
    found = match_suppliers_to_vendors(materials, vendors, 0.5).collect()
    assert bag(found) == bag([
        (None, "Nordhafen GmbH", "1", "Nordhafen GmbH", 1.0), ("9", "NORD-HAFEN  gmbh.", "1", "Nordhafen GmbH", 1.0),
        ("9", "Nordhaven GmbH", "1", "Nordhafen GmbH", 8 / 14), ("9", "ab", None, None, None)])
    strict = {r.O8_SUPPLIER_NAME: r.similarity for r in match_suppliers_to_vendors(materials, vendors, 0.6).collect()}
    assert strict["Nordhaven GmbH"] is None
