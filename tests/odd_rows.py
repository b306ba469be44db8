"""Edge-case rows for every table in a data folder. All data, including the corrupted text, is synthetic."""

HEADER = "cmd,date,revendeur,produit,qte,pu"
BOM, NO_BREAK_SPACE, WIDE_SPACE, ACUTE = map(chr, (0xFEFF, 0xA0, 0x3000, 0x301))

_FILES = {
    "_underscore.csv": f"{HEADER}\nodd-1,2025-12-01,-7,-5,1,2\n",
    ".dot.csv": f"{HEADER}\nodd-1,2025-12-01,-7,-5,1,2.0\nodd-1,2025-12-02,0,0,2.5,1",
    "a:b [1] {x} 100% *.CSV": f"\n  \r\n{HEADER}\r\n\r\n,,,,,\r\nodd-2,2025-1-2\r\n   \n \t\n  ",
    ' é;"q".csv': f'{HEADER},Note,\nodd-3,2025-12-01,0,0,1,1,"a,\n""b""",x\nodd-3,2025-12-01,0,0,1,1," A,\n""B"" ",X\n',
    "extras.csv": f"{HEADER},note,b"
    + "".join(
        f"\nodd-4,2025-12-01,0,0,1,1,{extra_fields}"
        for extra_fields in ("N/A", "x", ",x")
    ),
    "no_extras.csv": f"{HEADER}\nodd-4,2025-12-01,0,0,1,1\n",
    "stray_quotes.csv": f'{HEADER}\nodd"5,2025-12-01,0,0,"1"0, "2"\nodd\r6,2025-12-01,0,0,1,2\r',
    "decomposed.csv": f"{BOM}cmd,date,revendeur,produit,{NO_BREAK_SPACE}QTE{ACUTE}\t,pu\nodd-7,2025-12-01,0,0,1,2\n",
    "quoted_blank.csv": f'{HEADER}\n""\n" "\n',
    "mark_only.csv": BOM,
    "spaces_only.csv": " \n\n  ",
    "two_empty_headers.csv": f"{HEADER},,\n",
    "unclosed.csv": f'{HEADER}\nodd-8,2025-12-01,0,0,1,"2""\n',
    "trailing_comma.csv": f"{HEADER}\nodd-9,2025-12-01,0,0,1,2,\n",
    "empty one.csv": "",
    "empty two.csv": "",
    "packed.csv.gz": f"{HEADER}\n",
    "csv": f"{HEADER}\n",
}

_LINES = [
    ("odd-a", "2025-12-31", "-7", None, "-5", "2147483647.4999", "99999999999999.9999"),
    ("odd-a", "2025-12-31", "-7", None, "-5", "2147483647.5", "1"),
    (f"{WIDE_SPACE}ODD-A\t", "1500-2-3", "0", "0", "0", ".5", "5."),
    ("odd-a", "2025-12-31", "-7", "x", "-5", "1E1", "0.00005"),
    ("odd-b", "0000-01-01", "+0", "-0", "0e5", "-0.00004", "-0.00005"),
    (
        "odd-b",
        "2025-02-30",
        "9223372036854775808",
        "1e0",
        "9223372036854775807",
        "1e14",
        "99999999999999.99995",
    ),
    ("odd-b", "2026-01-01", "0", "NULL", "0.5", "-1", "1_0"),
    ("odd-b", "2025-01-01\n", "٣", "null", "0x1", "1d", "Infinity"),
    ("odd-c", "2024-06-01", "7000001", "-1", "7000001", "3", "1"),
    ("odd-c", "2024-06-01", "7000002", "-1", "7000002", "3", "1"),
    ("odd-c", "2024-06-01", "7000001", "-1", "7000002", "3", "1"),
    ("é" * 30, "2025-01-01", "0", None, "0", "0", "0"),
    ("é" * 31, "2025-01-01", "0", None, "0", "0", "0"),
    ("Stored-1", "2025-01-01", "0", None, "0", "4.4", "2"),
    ("stored-1", "2025-01-01", "0", None, "0", "4.5", "2"),
    ("stored-1", "2025-01-01", "0", None, "12345", "4", "2"),
    ("stored-bare", "2025-01-01", "0", None, "0", "4", "2"),
    (None,) * 7,
    ("",) * 7,
    *[("odd-hot", "2025-03-01", "0", None, "0", "1", "1")] * 400,
]

EDGE_CASE_ROWS = {
    "inbox_files": [
        *(
            (name, f"2025-12-{day:02} 00:00:00", text.encode())
            for day, (name, text) in enumerate(_FILES.items(), 8)
        ),
        (
            "latin.csv",
            "2025-12-16 00:00:00",
            f"{HEADER}\ncafé,2025-12-01,0,0,1,2\n".encode("latin-1"),
        ),
    ],
    "order_feed": [
        (file, row, delivered_at, *line)
        for file, delivered_at in (
            ("Z odd.csv", "2025-03-09 23:59:59"),
            ("a odd.csv", "2025-03-03 00:00:00"),
            ("É odd.csv", "2025-06-02 00:00:00"),
        )
        for row, line in enumerate(_LINES, 1)
    ],
    "src_regions": [
        (-1, 'Zone;"Sud" 1.5'),
        (0, "Renamed"),
        (7000001, "NA"),
        (7000002, "x" * 51),
    ],
    "src_resellers": [
        (-7, "Chez Moins", 0),
        (0, f"{NO_BREAK_SPACE}ZÉRO ", 0),
        (7000001, "Nouveau Comptoir", 7000001),
        (7000002, "Nouveau Comptoir", 7000002),
        (7000003, "Nouveau-Cömptoirs", 7000001),
    ],
    "src_products": [
        (-5, "Minus", float("nan")),
        (0, "ZERO", 2.00005),
        (7000001, "é" * 50, -0.00004),
        (7000002, "Endless", float("inf")),
        (7000003, "Dear", 1e14),
        (7000004, "None", 99999999999999.0),
    ],
    "src_production": [
        (-1, 0, 5, "2023-1-2"),
        (-2, 0, 5, "2023-01-02"),
        (70000001, 7000001, 2147483647, "2024-12-29"),
        (70000002, 7000001, 2**62, "2024-12-29"),
        (70000003, 7000002, 1, "2024-12-29"),
        (70000004, 0, 0, "1200-01-01"),
    ],
    "wh_regions": [
        (-1, 'zone;"sud" 1.5'),
        (0, "#ÉLAN\nCIE"),
        (-2, "Elancie"),
        (-3, "#" * 51),
    ],
    "wh_resellers": [
        (-7, "chez moins", -1),
        (0, "zéro", 0),
        (-8, "homeless", -99),
        (-9, "", -2),
        (-10, "x", -3),
    ],
    "wh_products": [
        (-1, -5, ' "minus";\r\nnew ', "-1"),
        (0, 0, "zero", "2"),
        (-2, -6, "", "0"),
    ],
    "wh_production": [
        (-1, 0, 5, "2023-01-02"),
        (-2, -99, 5, "2023-01-02"),
        (-3, 0, -2, "2024-06-28"),
        (-4, 0, 300, "2019-05-05"),
        (-5, -1, 2147483647, "2025-02-01"),
        (-6, -1, 2147483647, "2024-11-29"),
    ],
    "wh_orders": [
        (-1, "stored-1", "2024-06-28", 0),
        (-2, "stored-1", "2024-10-01", -7),
        (-3, "stored-bare", "2023-06-30", 0),
        (-4, "stored-homeless", "2024-03-01", -8),
        (-5, "stored-early", "2024-06-03", 7000001),
        (-6, "", "2021-11-30", -9),
        (-7, "z" * 31, "2025-01-15", -10),
    ],
    "wh_order_lines": [
        (-1, -1, 0, 4, "2"),
        (-2, -2, -1, 2147483647, "99999999999999.9999"),
        (-3, -99, 0, 1, "2"),
        (-4, -1, -99, 7, "0.005"),
        (-5, -4, 0, -3, "6"),
        (-6, -5, 0, 1, "6.0001"),
        (-7, -6, -2, 0, "-1"),
        (-8, -7, 0, 9, "0.6666"),
        (-9, -6, -2, -4, "1"),
        (-10, -6, -2, 3, "1"),
        *((-100 - n, -1, 0, 1 + n % 3, "2") for n in range(1000)),
    ],
}
