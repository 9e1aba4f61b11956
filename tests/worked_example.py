"""Synthetic eight-ball final, small enough to calculate every report metric by hand."""


def _make_delivery(batter: str, bowler: str, non_striker: str, **fields) -> dict:
    return {"batter": batter, "bowler": bowler, "non_striker": non_striker, **fields}


_RUN_OUT = {
    "kind": "run out",
    "player_out": "B",
    "fielders": [{"name": "Y"}, {"name": "Z"}],
}

_OPENING_OVER = [
    _make_delivery("A", "X", "B", runs={"batter": 4, "extras": 0, "total": 4}),
    _make_delivery("A", "X", "B", runs={"extras": 1, "total": 1}, extras={"wides": 1}),
    _make_delivery(
        "A",
        "X",
        "B",
        runs={"extras": 2, "total": 2},
        extras={"noballs": 1, "legbyes": 1},
    ),
    _make_delivery(
        "B",
        "X",
        "A",
        runs={"extras": 2, "total": 2},
        extras={"legbyes": 1, "noballs": 1},
    ),
    _make_delivery(
        "A", "X", "B", wickets=[{"kind": "caught", "player_out": "A", "fielders": [{}]}]
    ),
    _make_delivery(
        "C", "X", "B", wickets=[_RUN_OUT, {"kind": "retired hurt", "player_out": "C"}]
    ),
]

_LATE_OVER = [
    _make_delivery("Y", "A", "Z", runs={"batter": 6, "extras": 0, "total": 6}),
    _make_delivery("Y", "A", "Z", wickets=[{"kind": "retired out", "player_out": "Y"}]),
]

FINAL_MATCH = {
    "info": {
        "dates": ["2008-04-20", "2008-04-21"],
        "season": "2007/08",
        "teams": ["Kings XI Punjab", "Delhi Daredevils"],
        "toss": {"winner": "Delhi Daredevils", "decision": "field"},
        "outcome": {"winner": "Kings XI Punjab", "by": {"runs": 3}},
        "player_of_match": ["A", "X"],
        "venue": "Feroz Shah Kotla",
        "event": {"stage": "Final"},
    },
    "innings": [
        {
            "team": "Kings XI Punjab",
            "overs": [{"over": 0, "deliveries": _OPENING_OVER}],
        },
        {"team": "Delhi Daredevils", "overs": [{"over": 15, "deliveries": _LATE_OVER}]},
    ],
}
