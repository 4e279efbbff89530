"""Sheets of any size are read whole."""

from ledgerlens.sources import xlsx


def test_sheet_with_over_half_a_gigabyte_of_markup():
    long_text = "x" * 32_000
    rows = [[number, *[long_text] * 17] for number in range(1_000)]
    cells = xlsx.first_sheet_cells(xlsx.write_sheet([f"h{i}" for i in range(18)], rows))
    assert [next(cells)[3] for _ in range(18)] == [f"h{i}" for i in range(18)]
    for at in range(1_000):
        assert next(cells) == (at + 2, 0, xlsx.NUMBER, str(at))
        assert all(next(cells)[3] == long_text for _ in range(17))
    assert next(cells, None) is None
