"""Small invented inputs with their expected results (all content is made up)."""

T = "\t"

POSTS = [
    T.join(["200001", "500001", "ann", "Ann", "River river STONE, the river!", "RtID,;;#;;/;;@"]),
    T.join(["200002", "500001", "ann", "Ann", "A new stone; new #garden stone", "RtID,;;#,garden;;/;;@"]),
    T.join(["200003", "100001", "bo", "Bo", "I'm at the river, I’m at @garden", "RtID,;;#;;/;;@,garden"]),
    T.join(["200003", "100001", "bo", "Bo", '"river lamp', "-"]),
    T.join(["42", "500002", "cy", "Cy", "lamp lamp", "-"]),
    T.join(["200006", "500003", "ed", "Ed", "garden", "-"]) + T + T,
    T.join(["200009", "500003", "ed", "Ed", "\U0001f642 the", "-"]),
    T.join(["200004", "100000", "di", "Di", "river", "-"]),
    T.join(["200005", "500003", "ed", "Ed", "river", ""]),
    T.join(["200007", "500003", "ed", "Ed", "river", "stone", "-"]),
    T.join(["20x", "500003", "ed", "Ed", "river", "-"]),
    T.join(["200008", "+500003", "ed", "Ed", "river", "-"]),
    T.join(["", "500003", "ed", "Ed", "river", "-"]),
    T.join(["200010", "", "ed", "Ed", "river", "-"]),
    T.join(["200011", "9223372036854775808", "ed", "Ed", "river", "-"]),
]

EXPECTED_REASONS = [
    None,
    None,
    None,
    None,
    None,
    None,
    None,
    "author_not_above_threshold",
    "field_count",
    "field_count",
    "doc_id_not_numeric",
    "author_not_numeric",
    "doc_id_not_numeric",
    "author_not_numeric",
    "author_out_of_range",
]

INDEX_A = {
    "garden": "200002:1;200003:1;200006:1",
    "i'm": "200003:1",
    "i’m": "200003:1",
    "lamp": "42:2;200003:1",
    "new": "200002:2",
    "river": "200001:3;200003:2",
    "stone": "200002:2;200001:1",
}

STOP_LINES = ["# a comment", "a", "at", "", "i'm", "new", "the", "River"]

COUNTS_B1 = {
    ("garden", "200002", 1),
    ("garden", "200003", 1),
    ("garden", "200006", 1),
    ("i’m", "200003", 1),
    ("lamp", "200003", 1),
    ("lamp", "42", 2),
    ("river", "200001", 3),
    ("river", "200003", 2),
    ("stone", "200001", 1),
    ("stone", "200002", 2),
}

INDEX_B = {
    "garden": "200002:1;200003:1;200006:1;",
    "i’m": "200003:1;",
    "lamp": "200003:1;",
    "river": "200001:3;200003:2;",
    "stone": "200002:2;200001:1;",
}

SAVED_COUNTS = [
    T.join(["river", "200001", "9"]),
    T.join(["river", "200002", "10"]),
    T.join(["river", "200001", "1"]),
    T.join(["river", "100001", "9"]),
    T.join(["river", "100000", "50"]),
    T.join(["river", "abc", "1"]),
    T.join(["river", "200003", "-1"]),
    T.join(["river", "200004"]),
]
SAVED_COUNTS_INDEX = {"river": "200002:10;100001:9;200001:9;200001:1;"}
