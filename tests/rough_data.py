"""Generate synthetic test tables that are much dirtier than production data.

Values are drawn from small pools, so ties, duplicates and boundary dates are common. The data is skewed:
one product, one customer and one invoice each account for about a third of the invoice lines. Every
column contains nulls and malformed text.
"""

import random
from datetime import date, timedelta

from tests.support import AS_OF, make_export_lines

# Start and end dates of the reporting periods.
BOUNDARY_DATES = [
    *(
        AS_OF - timedelta(days)
        for days in (0, 28, 56, 84, 112, 168, 337, 364, 365, 441)
    ),
    *(date(year, month, 1) for year in (2024, 2025) for month in (1, 6, 7, 8)),
    date(2022, 1, 1),
]
EDGE_CASE_CODES = [
    "",
    " ",
    "DA",
    "da",
    "12-B",
    "-5",
    "+7",
    "101.",
    "101.5",
    "1" * 19,
    "101\n",
    "١٠١",
    "0",
    "9999",
]
EDGE_CASE_DATES = [
    "",
    "00/00/00",
    "02/30/24",
    "2025-6-1",
    "6/1/025",
    "6/1",
    "6/1/25 10:00",
    "\t6/1/25",
    "1/1/0000",
    "TBD",
]
EDGE_CASE_AMOUNTS = [
    "",
    " ",
    "($5.00)",
    "1e3",
    "n/c",
    ".",
    "1.2.3",
    "- 5",
    "1000000000000",
    "5\n",
    "NaN",
    "$",
]
CUSTOMERS = [
    *(f"Shop {number}" for number in range(25)),
    *(
        "QUILLMARKET #2",
        "the quillmarket",
        "Quill market",
        "Shop 1 ",
        "shop 1",
        "",
        " ",
    ),
    *(
        "Café",
        "Cafe\u0301",
        "Ａ wide",
        "\U0001f377 Bar",
        'The "Vine", Ltd',
        "Two\r\nLines",
        "back\\slash",
    ),
]
SALESPEOPLE = [
    "Ash",
    "Bo",
    "Cy",
    "",
    "Bill Back",
    "Vendor Bill Back",
    "bill back",
    "House Account",
    "House Account 2",
]
TEXTS = [
    "plain",
    "other",
    "",
    " padded ",
    'say "hi", twice',
    "tab\there",
    "line\nbreak",
    "#hash",
    "Rosé",
]
HEADERS = (
    "INVOICE#,INVOICE DATE,BILL-TO,SALESPERSON,PART#,PRODUCT NAME,VENDOR,QTY SOLD,BASE PRICE,SOLD FOR,COST,"
    "EXTENDED PRICE,EXTENDED COST,TOTAL GROSS PROFIT,MARGIN%"
).split(",")


class RandomDataGenerator(random.Random):
    def pick(self, *values):
        return None if self.random() < 0.06 else self.choice(values)

    def mostly(self, typical_value, edge_cases):
        return (
            self.pick(*edge_cases) if self.random() < 0.08 else self.pick(typical_value)
        )

    def hot_or(self, hot_key, other_key):
        return hot_key if self.random() < 1 / 3 else other_key

    def code(self, number):
        return self.mostly(
            self.choice(["{}", "{}", "{}.0", " {} ", "00{}", "{}.000"]).format(number),
            EDGE_CASE_CODES,
        )

    def part(self):
        return self.code(self.hot_or(101, self.randint(100, 130)))

    def day(self):
        day = self.choice(
            [
                self.choice(BOUNDARY_DATES) + timedelta(self.randint(-1, 1)),
                date(2025, 6, self.randint(1, 30)),
                AS_OF - timedelta(self.randint(-5, 1400)),
            ]
        )
        unpadded = f"{day.month}/{day.day}"
        date_strings = [
            f"{day:%m/%d/%y}",
            f"{unpadded}/{day:%y}",
            f" {unpadded}/{day.year} ",
            f"{day}",
        ]
        return self.mostly(self.choice(date_strings), EDGE_CASE_DATES)

    def money(self):
        amounts = [
            "$9.50",
            "9.5",
            "10",
            "$1,234.505",
            "-$3.00",
            "$-0.125",
            ".5",
            "5.",
            "0",
            " +$12.015 ",
            "2.0000005",
        ]
        return self.mostly(self.choice(amounts), EDGE_CASE_AMOUNTS)

    def units(self):
        return self.pick(1, 1, 2, 6, 6, 12, 12, 13, 24, 60, 0, -1, -13)

    def invoice(self):
        return self.code(self.hot_or(5000, self.randint(5000, 5060)))

    def table(self, count, make_row):
        """Generate ``count`` rows plus some duplicates, with unordered ``row_no`` values that have large gaps."""
        rows = [make_row() for _ in range(count)]
        rows += self.choices(rows, k=count // 8)
        row_numbers = [
            -(2**62),
            2**62,
            *self.sample(range(-50, 10 * len(rows)), len(rows) - 2),
        ]
        return [{**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)]


def generate_dirty_tables(seed):
    rng = RandomDataGenerator(seed)

    def make_invoice_line():
        amount_columns = (
            "base_price",
            "sold_for",
            "cost",
            "extended_price",
            "extended_cost",
            "total_gross_profit",
        )
        return {
            "invoice_number": rng.invoice(),
            "invoice_date": rng.day(),
            "customer": rng.hot_or("Quillmarket Depot", rng.pick(*CUSTOMERS)),
            "salesperson": rng.pick(*SALESPEOPLE),
            "part_code": rng.part(),
            "product_name": rng.pick(*TEXTS),
            "vendor_code": rng.pick(1, 2, 3, 99),
            "qty_sold": rng.units(),
            **{name: rng.money() for name in amount_columns},
            "margin": rng.pick("31.5%", ""),
        }

    def make_stock_item():
        return {
            "part_code": rng.code(rng.randint(100, 135)),
            "product_name": rng.pick(*TEXTS),
            "case_pack": rng.pick("12", "6", "6.0", "1", "0", "", " ", "keg"),
            "vendor_code": rng.pick(1, 1, 2, 3, 98),
            "vendor_name": rng.pick(*TEXTS),
            "category_name": rng.mostly(
                rng.choice(["Wine", "Craft Beer", "Cider", "beer"]), ["Keg Deposits"]
            ),
            "sub_category_name": rng.pick("Red", "White", ""),
            "location": rng.pick("A1", "a1", "Z9", "N/A", "", "Ａ", "\U0001f377"),
            "total_onhand": rng.pick(0, 0, -4, 1, 7, 30, 900),
            **{name: rng.money() for name in ("cost", "weighted_cost", "price")},
            "discontinued": rng.mostly(False, [True]),
            "date_created": rng.mostly("3/4/98", EDGE_CASE_DATES),
            "date_last_sold": rng.day(),
        }

    def make_open_order():
        return {
            "part_code": rng.part(),
            **{
                name: rng.pick(*TEXTS)
                for name in ("product_name", "active_po", "category")
            },
            "date_ordered": rng.day(),
            **{
                name: rng.units()
                for name in ("qty_on_order", "outstanding", "days_on_order")
            },
        }

    def make_order_line():
        header = {
            "po_date": rng.day(),
            **{name: rng.pick(*TEXTS) for name in ("po_number", "shipper", "dealer")},
        }
        detail = {
            "part_code": rng.part(),
            "product_name": rng.pick(*TEXTS),
            "qty_ordered": rng.units(),
        }
        return {**header, **detail} if rng.random() < 0.2 else detail

    def make_status_row():
        text_fields = {
            name: rng.pick(*TEXTS, None)
            for name in ("product_name", "status", "vs_notes")
        }
        return {
            "part_code": rng.part(),
            "start_date": rng.day(),
            "end_date": rng.day(),
            **text_fields,
        }

    def make_allowance_rule():
        return {
            "part_code": rng.part(),
            "vendor_code": rng.pick(1, 2, 3, 97),
            "case_pack": "99",
            "vintage": rng.pick(*TEXTS),
            "sell_price": rng.choice(["9999", rng.money()]),
            "da_qty": rng.pick(1, 6, 12, 24, -20),
            "da_amount": rng.money(),
            "date_active": rng.choice(["2024-01-01", rng.day()]),
            "expiration": rng.choice(["9999-12-31", rng.day()]),
        }

    def make_export_file(file_index):
        headers = rng.sample([*HEADERS, "", "", "Route", "cost"], rng.randint(12, 19))
        line_ending = rng.choice(["", "\r"])

        def format_field(value):
            text = "" if value is None else str(value).replace("\n", " ")
            return (
                '"' + text.replace('"', '""') + '"'
                if "\t" in text or rng.random() < 0.2
                else text
            )

        def make_data_line():
            values = dict(zip(HEADERS, make_invoice_line().values()))
            fields = [format_field(values.get(header, "extra")) for header in headers]
            malformed_rows = [
                [],
                fields[:4],
                [*fields, "surplus"],
                ['"left open', *fields],
                ['"closed"early', *fields[1:]],
            ]
            return (
                "\t".join(rng.choice(malformed_rows) if rng.random() < 0.15 else fields)
                + line_ending
            )

        header_line = (
            "\t".join(rng.choice([name, name.title()]) for name in headers)
            + line_ending
        )
        return make_export_lines(
            f"export {file_index}.txt",
            header_line,
            *(make_data_line() for _ in range(30 * file_index)),
        )

    lines = rng.table(1500, make_invoice_line)
    lines += [
        {**line, "row_no": 10**6 + index, "cost": "0.77"}
        for index, line in enumerate(lines[:150])
    ]
    hot_item = {
        **make_stock_item(),
        "part_code": "101",
        "product_name": "Hot",
        "case_pack": "6",
        "date_created": "1/1/20",
    }
    return {
        "invoice_lines": lines,
        "invoice_exports": [
            row for file_index in range(5) for row in make_export_file(file_index)
        ]
        + make_export_file(5)[:4],
        "stock_items": [
            {
                **hot_item,
                "row_no": -(2**63),
                "discontinued": False,
                "category_name": "Wine",
            },
            *rng.table(60, make_stock_item),
        ],
        "open_pos": [*rng.table(60, make_open_order), {"row_no": -60}],
        "po_history": rng.table(300, make_order_line),
        "customer_list": rng.table(
            50,
            lambda: {
                "customer": rng.pick("Quillmarket Depot", *CUSTOMERS),
                "key_account": rng.pick("Y", "N", "", None),
            },
        ),
        "chain_assortments": rng.table(
            30, lambda: {"list_name": rng.choice("AABc"), "part_code": rng.part()}
        ),
        "vendor_status": rng.table(25, make_status_row),
        "monthly_specials": rng.table(20, make_status_row),
        "unposted_invoices": rng.table(
            20, lambda: {"invoice_number": rng.mostly(rng.invoice(), ["77"])}
        ),
        "allowance_rules": rng.table(150, make_allowance_rule),
        "vendor_index": rng.table(
            8,
            lambda: {"vendor_code": rng.pick(1, 2, 3), "vendor_name": rng.pick(*TEXTS)},
        ),
    }
