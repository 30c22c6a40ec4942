"""Orders from text files. All records are made up for the test, the damaged ones on purpose."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tiermart.plans.intake import take_in_orders
from tiermart.sources.versions import read_table

TIME = "1997-03-01 09:30:00.000001"
SOUND = [
    f'1,7,"O",12.50,1997-02-28,"1-URGENT","Clerk",0,"two\nlines, a ""quote"" and a comma",{TIME}',
    f'1,7,"O",12.50,1997-02-28,"1-URGENT","Clerk",0,"two\nlines, a ""quote"" and a comma",{TIME}',
    f'2,,"",,,,"  spaces  ",,"",{TIME}',
    f'3,,,-0.01,,,"\r \r\n",,"{"é" * 70_000}",',
]
DAMAGED = [
    f'4,7,"O",n/a,1997-02-28,"1-URGENT","Clerk",0,"broken\nprice, with ""quotes""",{TIME}',
    '5,7,"O",12.50,1997-02-28,"1-URGENT","Clerk",0,"no last field\n"',
    f'6,7,"O",12.50,1997-02-28,"1-URGENT","Clerk",0,"one too many",{TIME},9',
    f'7,7,"O",12.50,1997-02-30,"1-URGENT","Clerk",0,"no such day",{TIME}',
    f'8,7,"O",12345678901234567.00,1997-02-28,"1-URGENT","Clerk",0,"too large",{TIME}',
    '9,7,"O",12.50,1997-02-28,"1-URGENT","Clerk",0,"no time of day",1997-03-01',
    f'x,7,"O",12.50,1997-02-28,"1-URGENT","Clerk",0,"{"long " * 30_000}",{TIME}',
]


def test_sound_records_become_orders_and_damaged_ones_keep_their_text(spark, tmp_path):
    (tmp_path / "delivery").mkdir()
    for i, records in enumerate([SOUND[:1] + DAMAGED[:3] + SOUND[1:2], SOUND[3:] + DAMAGED[3:] + SOUND[2:3], []]):
        (tmp_path / "delivery" / f"{i}.csv").write_bytes("".join(r + "\n" for r in records).encode())
    rows = take_in_orders(spark, str(tmp_path / "delivery"), str(tmp_path / "tables")).collect()
    assert sorted(r.record for r in rows if not r.accepted) == sorted(DAMAGED)
    assert all(set(tuple(r)[1:-1]) == {None} for r in rows if not r.accepted)
    at = datetime(1997, 3, 1, 9, 30, 0, 1)
    first = (1, 7, "O", Decimal("12.50"), date(1997, 2, 28), "1-URGENT", "Clerk", 0, 'two\nlines, a "quote" and a comma', at)
    second = (2, None, "", None, None, None, "  spaces  ", None, "", at)
    third = (3, None, None, Decimal("-0.01"), None, None, "\r \r\n", None, "é" * 70_000, None)
    assert sorted((tuple(r)[1:-1] for r in rows if r.accepted), key=lambda r: r[0]) == [first, first, second, third]
    assert read_table(spark, f"{tmp_path}/tables/orders").count() == len(SOUND)
    assert read_table(spark, f"{tmp_path}/tables/rejected_orders").columns == ["record"]
