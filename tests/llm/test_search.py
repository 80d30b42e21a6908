"""Passage search, secrets and licences against direct searches."""

import base64
import json
import random
import re
import time

from starmart.llm import decontamination, license_scan, secret_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_windows_match_direct_search():
    random.seed(3)
    make = lambda n: " ".join(random.choice(["a", "b", "ça", "D4"]) for _ in range(n))
    items = [(str(i), make(n)) for i, n in enumerate([0, 1, 2, 5, 9, 10, 11, 14])]
    windows = decontamination.Windows(items, 10)
    for text in [None, "", "!", "a", items[5][1] * 2] + [make(random.randrange(1, 300)) for _ in range(40)]:
        words, hit, found = WORD.findall((text or "").lower()), set(), set()
        for item_id, item in items:
            w = WORD.findall(item.lower())
            for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(item_id)
        n, starts, ends, owners = windows.search(text)
        assert (n, {p for s, e in zip(starts, ends) for p in range(s, e)}, set(owners)) == (len(words), hit, found)


def test_passages_found_in_several_passes_and_with_clashing_columns(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"x {passage} y", 5), (1, f"x {passage} y", 5), (2, "nothing here", 5), (3, None, 5), (4, "short one", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, passages int")
    items = spark.createDataFrame([("a", passage), ("b", "Short ONE"), (None, passage), ("c", None)], "item_id string, text string")
    for size in (1, 1 << 20):
        found = decontamination.find_passages(documents, items, "hits", pass_windows=size).collect()
        assert sorted((r.doc_id, r.hits.n_hit, tuple(r.hits["items"])) for r in found) == [
            (1, 11, ("", "a")), (1, 11, ("", "a")), (2, 0, ()), (3, 0, ()), (4, 2, ("b",))]
        left = decontamination.remove_contaminated(documents, items, pass_windows=size)
        assert left.columns == documents.columns and {r.doc_id for r in left.collect()} == {2, 3}
    assert decontamination.remove_contaminated(documents, items.limit(0)).count() == 5


def test_secrets():
    # All credentials here are made up for the test.
    body = "Zk3" * 10
    good = f"ghp_{body}{secret_scan.base62_checksum(body)}"
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    key = base64.b64encode(b"\x30\x05hello").decode()
    cases = {
        "é PASSWORD = 'abcdefgh'": [("assign", 2, 22)],
        "token: short": [],
        "secret=secret=password:abcdefghi": [("assign", 0, 22)],
        "AKIA1234567890AB akia1234567890ABCD": [("access", 0, 16)],
        "0" * 31 + " " + "0a" * 16 + "G": [("hex", 32, 64)],
        f"see {good}.": [("forge", 4, 44)],
        f"see {good[:-1]}!": [],
        f"{header}.e30.sig eyJ4.e30.sig": [("jwt", 0, len(header) + 8)],
        f"-----BEGIN PRIVATE KEY-----\n{key}\n-----END PRIVATE KEY-----": [("pem", 0, 54 + len(key))],
        "-----BEGIN PRIVATE KEY-----\nMAVo\n-----END PRIVATE KEY-----": [],
    }
    scan = secret_scan.Scanner().scan
    assert {text: scan(text) for text in cases} == cases
    assert scan(None) == scan("") == []


def test_openssh_keys_and_keys_with_headers():
    # All keys here are made up for the test.
    def pem(label, raw, headers=""):
        return f"-----BEGIN {label}-----\n{headers}{base64.b64encode(raw).decode()}\n-----END {label}-----"

    field = lambda x: len(x).to_bytes(4) + x
    parts = [field(b"none"), field(b"none"), field(b""), (1).to_bytes(4), field(b"public"), field(b"private!")]
    key = b"openssh-key-v1\0" + b"".join(parts)
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    good = [pem("OPENSSH PRIVATE KEY", key), pem("RSA PRIVATE KEY", b"0123456789abcdef" * 3, headers)]
    bad = [pem("OPENSSH PRIVATE KEY", key[:-1]), pem("OPENSSH PRIVATE KEY", key[:30]), pem("RSA PRIVATE KEY", b"0123456789", headers)]
    scan = secret_scan.Scanner().scan
    assert [[x for x in scan(text) if x[0] == "pem"] for text in good] == [[("pem", 0, len(text))] for text in good]
    assert not any(x[0] == "pem" for text in bad for x in scan(text))


def test_secret_columns(spark):
    rows = [(1, "x token=abcdefgh1", 0), (1, "x token=abcdefgh1", 0), (None, None, 0), (2, "y " * 200_000 + "f" * 40, 0)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int"), "found").collect()
    assert sorted(r.found.spans for r in found) == ["", "assign:2:17", "assign:2:17", "hex:400000:400040"]


def test_licences_and_changed_wording():
    mit = license_scan.TEMPLATES["MIT"][1]
    text = f"word {mit.replace('free of charge', 'free of any charge')} and more words\nAll rights reserved."
    (name, start, end, missing, added), second = license_scan.find_notices("é " + text)
    assert (name, missing, added) == ("MIT", 0, 1) and ("é " + text)[start:end].startswith("Permission is")
    assert second[0] == "all-rights-reserved"
    for name, texts in license_scan.TEMPLATES.items():
        for notice in texts:
            assert [x[0] for x in license_scan.find_notices(f"some words {notice} then others")] == [name]
    assert license_scan.find_notices(None) == license_scan.find_notices("the licence of a driver, with permission") == []


def test_licences_that_differ_in_one_word_or_clause():
    bsd = license_scan.BSD + license_scan.BSD_DISCLAIMER
    cases = {
        "Released under the ISC License.": ["ISC"],
        "Released under the Foo License.": [],
        "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
        "Licensed under the Apache License, Version 1.0.": [],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        license_scan.TEMPLATES["GPL-3.0"][1].replace("GNU General", "GNU Affero General"): ["AGPL-3.0"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: Foo": [],
        "it is released under the Apache 2.0 license": ["Apache-2.0"],
        "GNU General Public License v3.0": ["GPL-3.0"],
        "GNU Lesser General Public License v3.0": ["LGPL-3.0"],
        license_scan.GNU_NOTICE.format(work="library", kind="Lesser General", version="2.1"): ["LGPL-2.1"],
        license_scan.GNU_NOTICE.format(work="program", kind="General", version="2").replace(
            "either version 2 of the License, or (at your option) any later version", "version 2 of the License"): ["GPL-2.0"],
        bsd: ["BSD-2-Clause"],
        bsd.replace("1. ", "").replace("2. ", ""): ["BSD-2-Clause"],
    }
    assert {text: [x[0] for x in license_scan.find_notices(f"some words {text} then others")] for text in cases} == cases


def test_repeated_keywords_take_time_in_proportion():
    start = time.process_time()
    assert secret_scan.Scanner().scan("eyJ" * 300_000) == []
    assert license_scan.find_notices("with your permission we go on and on through the long wide valley " * 2000) == []
    assert time.process_time() - start < 5
