"""All credentials here are made up."""

import re

from panelkit.llm.secret_scan import find_secrets, find_spans

HEX = "0123456789abcdef01234567"


def brute(text):
    """The three fixed patterns as they are defined, failing matches dropped afterwards."""
    assign = r"""(?:(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda x: (x[1], ["assign", "access", "hex"].index(x[0])))


def test_fixed_patterns_match_their_definition():
    texts = [
        f'token = "{HEX}" x', f"API_KEY:'{HEX}{HEX}' secret=token: abcdefg", "AKIA" + "AKIA" * 4, "AKIASHORT", "ſecret=abcdefgh",
        f"é {HEX[:23]} {HEX[:23]}g{HEX}", "password=password=hunter22", "passwd : short", "", f"toKen={HEX[:8]}", "secret\n=abcdefgh",
    ]
    for text in texts:
        assert [x for x in find_spans(text) if x[0] != "literal"] == brute(text), text


def test_constants_are_followed_to_sensitive_names():
    text = "k = 'Zx81-unguessable'\nname = 'Plain-Value-77'\ndb_pwd = k\n\"signing_key\": \"q9!vv#Lmn0pp\"\n"
    literals = [text[a:b] for kind, a, b in find_spans(text) if kind == "literal"]
    assert literals == ["Zx81-unguessable", "q9!vv#Lmn0pp"]


def test_typed_declarations_and_bare_values_are_read_whole():
    for text, secret in (
        ('db_pwd: str = "Zx81-unguessable"', "Zx81-unguessable"),
        ('let dbPwd: string = "Zx81-unguessable";', "Zx81-unguessable"),
        ('password: str | None = "Zx81-unguessable"', "Zx81-unguessable"),
        ("DB_PASSWORD=p@ss!w0rd#19", "p@ss!w0rd#19"),
        ("PASSWORD=abcd1234!XYZ987 ./run", "abcd1234!XYZ987"),
        ("A=1\nDB_PWD=abcd1234!XYZ987\nB=2", "abcd1234!XYZ987"),
        ('log: user=bob,db_pwd="Zx81-unguessable"', "Zx81-unguessable"),
    ):
        assert secret in [text[a:b] for kind, a, b in find_spans(text) if kind == "literal"], text


def test_every_row_comes_back(documents):
    df = documents([(1, f"token={HEX}"), (1, f"token={HEX}"), (2, None), (3, ""), (None, "x" * 200_000)], spans="1")
    rows = find_secrets(df).collect()
    assert sorted(len(r["spans"]) for r in rows) == [0, 0, 0, 2, 2]
    assert find_secrets(documents([])).count() == 0
