"""Corpus operators against brute-force versions on small, made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import (
    chat, fingerprints, line_dedup, mixing, near_dedup, packing, quality_model, quality_rules, repeats, token_store,
)
from reelrank.llm.runs import Run
from reelrank.llm.tokens import Encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, first string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def made_up_texts() -> list[str | None]:
    """Texts invented for these tests: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)] + ["étude", "漢字", "naïve"]

    def prose(n: int) -> str:
        return re.sub(r"((?:\S+ ){11}\S+) ", r"\1\n", " ".join(rng.choice(words) for _ in range(n)))

    texts: list[str | None] = [prose(rng.randint(1, 220)) for _ in range(40)]
    base = prose(300)
    for _ in range(12):  # near copies that differ in a few words
        own = re.split("( |\n)", base)
        for _ in range(rng.randint(1, 12)):
            own[2 * rng.randrange(300)] = rng.choice(words)
        texts.append("".join(own))
    passage = prose(60)
    texts += [prose(50) + " " + passage + "\n" + prose(30) for _ in range(5)]
    texts += [texts[0], texts[0], texts[3]]
    long_line = " ".join(rng.choice(words) for _ in range(20))
    texts += [long_line, long_line.replace(" ", "  ", 1), long_line + " more", long_line.split(" ", 1)[1]]
    texts += [None, "", " \n\t", "one", "One", "two words", "a\n" * 30, "same " * 200, "x" * 3000, prose(9000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """The texts as a table with extra columns whose names clash with the operators' own."""
    rows = [(3 * i, t, "en", f"s{i % 5}" if i % 11 else None, len(t or ""), "x", "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts():
    return {3 * i: t for i, t in enumerate(made_up_texts())}


def shingles(text: str | None, width: int) -> set:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_all_pairs(sets: dict[int, set]) -> dict[int, int]:
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: top(i) for i in sets}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {i: shingles(t, 2) for i, t in texts.items()}
    want = groups_by_all_pairs(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert got == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


def test_near_duplicates_in_a_crowded_region(spark):
    """Many edited copies of one made-up text, most of them too far apart to be linked with each other."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(200)]
    rows = []
    for i in range(400):
        own = list(base)
        for _ in range(rng.choice([2, 8, 14, 18])):
            own[rng.randrange(200)] = f"x{rng.randrange(5000)}"
        rows.append((i, " ".join(own)))
    want = groups_by_all_pairs({i: shingles(t, 2) for i, t in rows})
    assert 1 < len(set(want.values())) < 400
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2)
    assert {r.doc_id: r.component_id for r in got.collect()} == want


def test_near_duplicates_among_many_that_just_fail(spark):
    """Made-up texts that share a template and are 77 % alike, but for one partner each at 81 %."""
    template = " ".join(f"w{i}" for i in range(200))
    rows = [(i, " ".join([template, *(f"p{i // 2}-{k}" for k in range(6)), *(f"x{i}-{k}" for k in range(24))])) for i in range(6000)]
    a, b, c = (shingles(rows[i][1], 2) for i in range(3))
    assert 100 * len(a & b) >= 80 * len(a | b) and 75 * len(a | c) < 100 * len(a & c) < 80 * len(a | c)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), width=2).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_no_linked_pair_is_missing_among_those_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SLICE", 30)
    rng = random.Random(4)
    rows = []
    for i in range(200):  # made-up copies of one text that differ in a few words, some of them shortened
        own = [f"w{k}" for k in range(rng.choice([90, 100, 110]))]
        for _ in range(rng.randint(0, 9)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(50)}"
        rows.append((i, " ".join(own)))
    sets = [shingles(t, 2) for _, t in rows]
    linked = {(a, b) for b in range(200) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    texts = spark.createDataFrame(rows, "id long, text string")
    pairs = near_dedup._sharing(texts.selectExpr("id", "id as component"), texts, Run(spark, "pairs"), 2, 80).collect()
    assert 0 < len(linked) < 199 * 100 and linked <= {(r.a, r.b) for r in pairs}
    assert all(r.apart <= len(sets[r.a] ^ sets[r.b]) for r in pairs)


def test_repeated_lines_match_a_scan_in_order(docs, texts):
    dropped, lines, seen, wholes, changed, shorter = {}, 0, set(), {}, {}, {}
    for i, text in texts.items():
        for k, line in enumerate((text or "").split("\n")):
            words = tuple(WORD.findall(line))
            if words in seen:
                dropped.setdefault(i, set()).add(k)
            if words:
                lines += 1
                seen.add(words)
            if len(words) < line_dedup.MIN_WORDS:
                continue
            less = [words[:j] + words[j + 1 :] for j in range(len(words))]
            if words in shorter or any(x in wholes or (x, j) in changed for j, x in enumerate(less)):
                dropped.setdefault(i, set()).add(k)
            wholes[words] = True
            for j, x in enumerate(less):
                changed[x, j] = shorter[x] = True
    assert dropped and lines > sum(map(len, dropped.values()))
    rows = line_dedup.drop_repeated_lines(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        kept = None if texts[r.doc_id] is None else [x for k, x in enumerate(texts[r.doc_id].split("\n")) if k not in dropped.get(r.doc_id, ())]
        assert r.n_lines_dropped == len(dropped.get(r.doc_id, ()))
        assert r.text == (None if kept is None else "\n".join(kept))
        assert (r.id, r.first) == ("x", "y")


def test_short_lines_go_only_if_they_equal_an_earlier_one(spark):
    rows = [(1, "Read more\n\n漢字漢字漢字漢字\none two"), (2, "Read  more\n\n漢字漢字漢字漢字\none three\nRead"), (3, "one two\nend")]
    cut = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines_dropped) for r in cut} == {1: (rows[0][1], 0), 2: ("\none three\nRead", 2), 3: ("end", 1)}
    cut = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=2).collect()
    assert {r.doc_id: (r.text, r.n_lines_dropped) for r in cut} == {1: (rows[0][1], 0), 2: ("\nRead", 3), 3: ("end", 1)}


def test_repeats_match_every_50_byte_string(docs, texts):
    first, want = {}, {}
    for i, text in texts.items():
        data = (text or "").encode()
        mask, own = bytearray(len(data)), set()
        for k in range(len(data) - 49):
            if data[k : k + 50] in first:
                mask[k : k + 50] = b"\1" * 50
            own.add(data[k : k + 50])
        for s in own:
            first.setdefault(s, i)
        runs = len(re.findall(b"\1+", bytes(mask)))
        want[i] = (len(data), sum(mask), runs, bytes(b for b, m in zip(data, mask) if not m))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and any(w[1] for w in want.values())


def test_quality_ledger_matches_plain_counts(docs, texts):
    for r in quality_rules.ledger(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert bool(r.failed_rules & quality_rules.mask("base")) == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_ablations_count_what_only_one_rule_rejects(docs):
    entries = quality_rules.ledger(docs)
    failed = [r.failed_rules for r in entries.collect()]
    got = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablations(entries, "v1").collect()}
    assert got == {
        name: (sum(bool(f >> bit & 1) for f in failed), sum(f == 1 << bit for f in failed))
        for bit, name in enumerate(quality_rules.RULES)
    }


@needs_tokenizers
def test_token_store_gives_back_every_id_in_order(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    plain, start = Tokenizer.from_file(path), 0
    token_store.write_store(docs, str(tmp_path / "store"), path)
    rows = sorted(token_store.read_store(spark, str(tmp_path / "store")).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_those_of_whole_texts(name):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, name)
    plain = Tokenizer.from_file(path)
    # Made up for the test: accents that join with one case only, and every kind of white space.
    signs = ["A", "h", "H", "T", "\u0331", "\u0301", "\u0130", "É", "ß", "'S", "'s", ".", "9", "中", "\u00a0", "\u2003", *" \t\n\x0b\x0c\r"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(3000)]
    for at, to, ids, starts in Encoder(path).encode(pa.array(texts)):
        for k in range(at, to):
            assert ids[starts[k - at] : starts[k - at + 1]].tolist() == plain.encode(texts[k], add_special_tokens=False).ids


@pytest.mark.parametrize("lower", [False, True])
def test_names_of_special_tokens_are_read_as_the_library_reads_them(lower, tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, trainers

    made = Tokenizer(models.BPE())
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    if lower:
        made.normalizer = normalizers.Lowercase()
    special = ["<|end|>", "</s>", "[A b]"]
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    made.train_from_iterator(["the end of the text"] * 9, trainers.BpeTrainer(special_tokens=special, initial_alphabet=alphabet, show_progress=False))
    path = str(tmp_path / "made.json")
    made.save(path)
    plain, draw = Tokenizer.from_file(path), random.Random(2)
    # Made up for the test: texts that happen to hold such names, whole or in part.
    pieces = [*special, "<|END|>", "</S>", "[a b]", "The", "end", " ", "\n", "<|", "é", "."]
    texts = [None, "", *("".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(2000)), "The end. Of the text"]
    for at, to, ids, starts in Encoder(path).encode(pa.array(texts)):
        for k in range(at, to):
            assert ids[starts[k - at] : starts[k - at + 1]].tolist() == plain.encode(texts[k] or "", add_special_tokens=False).ids


def test_boundaries_select_any_value():
    values = np.sort(np.random.default_rng(1).integers(0, 1_000_000, 5000))
    for part in (values, values[:1], np.array([0, 0, 7]), np.array([5_000_000_000])):
        packed = token_store.Boundaries.build(part)
        assert (packed.all() == part).all()
        assert [packed.select(i) for i in range(0, len(part), 97)] == part[::97].tolist()


@needs_tokenizers
def test_packing_places_every_id_once_without_padding(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    plain, pieces, fill = Tokenizer.from_file(path), {}, {}
    for r in packing.pack(docs, path, with_ids=True).collect():
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        fill.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(x for _, x in sorted(pieces[i])) == ids
    for places in fill.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= packing.LENGTH


def test_cutting_patterns_stay_within_a_sequence_and_waste_little():
    sizes = np.arange(1, packing.LENGTH // packing.CLASS + 1)
    counts = np.random.default_rng(2).integers(0, 60_000, len(sizes)) // sizes
    used, sequences = np.zeros(len(counts), int), 0
    for times, pattern in packing.cutting_patterns(counts):
        assert (pattern * sizes).sum() <= len(sizes)
        used, sequences = used + times * pattern, sequences + times
    seated = np.minimum(used, counts)
    assert seated.sum() > 0.97 * counts.sum()
    assert len(sizes) * sequences < 1.01 * (seated * sizes).sum()


@needs_tokenizers
def test_long_tails_are_cut_rather_than_padded(spark):
    rows = [(i, "word " * 1400) for i in range(40)]
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), path)
    lengths = [r[1] for r in packed.groupBy("sequence_id").sum("length").collect()]
    assert sum(lengths) == 40 * 1401 and all(n & (n - 1) == 0 for n in lengths)


def test_fingerprints_estimate_the_overlap_of_edited_texts(docs, texts):
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in fingerprints.edited_likeness(docs).collect()}
    plain = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(docs).collect()}
    assert sorted(got) == sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].fingerprint == plain[i]
        for near, b in ((got[i].near_edited, edited), (got[i].near_next, other)):
            x, y = shingles(text, 5), shingles(b, 5)
            assert abs(near - (len(x & y) / len(x | y) if x | y else 1)) < 0.15


def test_mix_fills_quotas_and_agrees_with_itself(docs, texts):
    first, again = (sorted((r.doc_id, r.size, r.target, r.copies) for r in mixing.mix(docs).collect()) for _ in range(2))
    assert first == again and len(first) == len(texts)
    assert all(0 <= copies <= 2 for *_, copies in first)


def test_each_source_gives_about_its_target(spark):
    """Words taken per source against targets worked out from the weights 3, 1, 2."""
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 60), rng.choices(["a", "b", "c", None], [50, 5, 30, 15])[0]) for i in range(1200)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.copies
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()), rel=1e-3)
    assert all(abs(taken[s] - target[s]) <= 60 + 0.01 * target[s] and target[s] <= 2 * size[s] for s in size)


def test_overlapping_sources_share_documents_before_repeating_them():
    # One pattern belongs to both sources: each quota can be met without a second copy.
    assert mixing.route([([0], 100), ([1], 20), ([0, 1], 80)], [100, 100]) == [100, 20, 80]
    assert mixing.route([([0], 10), ([1], 10)], [20, 5]) == [20, 5]
    assert mixing.quotas([100, 10, 100], [1, 2, 1], 150) == [65, 20, 65]


def test_sources_of_their_own_need_no_flow():
    """100,000 separate sources beside two that overlap; the same words as when all of them flow."""
    patterns = [([i], 10 + i % 7) for i in range(100_000)] + [([100_000], 100), ([100_001], 20), ([100_000, 100_001], 80)]
    sizes = [words for _, words in patterns[:100_000]] + [180, 100]
    targets = [round(t) for t in mixing.quotas(sizes, mixing.repeating_weights(sizes), 1.5 * sum(w for _, w in patterns))]
    taken = mixing.route(patterns, targets)
    assert taken[:100_000] == targets[:100_000] and sum(taken[100_000:]) == sum(targets[100_000:])
    few = patterns[:40] + [([40], 100), ([41], 20), ([40, 41], 80)]
    assert mixing.route(few, targets[:40] + [100, 100]) == mixing._flow(few, targets[:40] + [100, 100], 2)


def chats_by_hand(turns: list[tuple]) -> Counter:
    """Plain rendering of every dialogue for each speaker, with the learnt passages."""
    dialogues: dict = {}
    for i, (conv, turn, role, text) in enumerate(turns):
        said = (turn is None, turn or 0, role or "unknown", text or "")
        dialogues.setdefault((conv, i if conv is None else 0), []).append(said)
    found = Counter()
    for (conv, _), said in dialogues.items():
        for speaker in {role for _, _, role, _ in said} - {"system"}:
            out, own = "", []
            for _, _, role, text in sorted(said):
                name = role.replace("<|", "<||")
                out += "<|assistant|>\n" if role == speaker else "<|system|>\n" if role == "system" else f"<|user|>\n{name}: "
                out += text.replace("<|", "<||") + "\n"
                own += [text.replace("<|", "<||") + "\n"] if role == speaker else []
            found[conv, speaker, out, tuple(own)] += 1
    return found


def test_each_speaker_is_the_assistant_of_the_whole_dialogue(spark):
    """Dialogues invented for this test: a long one, texts that hold headers, missing ids, names and texts."""
    rng = random.Random(8)
    names, texts = ["Ann", "Bo", "<|assistant|>", "system", None], ["Hi", "", None, "<|assistant|>\nMe", "é😀", "a\nb"]
    said = [(rng.choice([1, 2, 3, None]), rng.choice([None, *range(9)]), rng.choice(names), rng.choice(texts)) for _ in range(80)]
    said += [(7, i, ("system", "Ann", "Bo")[min(i, 1 + i % 2)], f"turn {i}") for i in range(700)] + [(8, 0, "system", "alone")]
    table = spark.createDataFrame([(*x, "y") for x in said], "conv_id long, turn long, role string, text string, speaker string").repartition(3)
    rows = chat.rotate_perspectives(table).collect()
    assert Counter((r.conv_id, r.speaker, r.text, tuple(r.text[s.start : s.stop] for s in r.learn)) for r in rows) == chats_by_hand(said)
    assert chat.rotate_perspectives(table.limit(0)).count() == 0


def test_quality_model_ranks_held_out_grades(spark):
    # Ratings follow words invented for this test: "vile" is worst, "junk" is poor.
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = [rng.choice("lorem ipsum dolor sit amet sed elit nunc quam".split()) for _ in range(40)]
        grade = i % 3
        words[rng.randrange(40)] = ("vile", "junk", "fine")[grade]
        rows.append((i, " ".join(words), grade))
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade long")
    model = quality_model.fit_quality_model(rated, rated.where("doc_id < 600").select("doc_id", "grade"))
    scored = quality_model.grade_documents(rated.where("doc_id >= 600"), model).join(rated, "doc_id").collect()
    assert np.mean([round(r.expected_grade) == r.grade for r in scored]) > 0.9
    assert np.mean([r.kept == (r.grade == 2) for r in scored]) > 0.9


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert quality_rules.ledger(none).count() == 0
    assert fingerprints.edited_likeness(none).count() == 0
    assert mixing.mix(none).count() == 0
    model = quality_model.fit_quality_model(none, spark.createDataFrame([], "doc_id long, grade long"))
    assert quality_model.grade_documents(none, model).count() == 0


@needs_tokenizers
def test_empty_tables_tokenize_to_nothing(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack(none, os.path.join(TOKENIZERS, "word_bpe_49k.json")).count() == 0
    token_store.write_store(none, str(tmp_path / "none"), os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    assert token_store.read_store(spark, str(tmp_path / "none")).count() == 0


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f g h i j", "s"), (1, "a b c d e f g h i j", "s"), (1, "a b c d e f g h i j", None), (None, None, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert near_dedup.near_duplicates(odd).count() == 4
    assert line_dedup.drop_repeated_lines(odd).count() == 4
    assert repeats.remove_repeats(odd).count() == 4
    assert fingerprints.edited_likeness(odd).count() == 4
    assert mixing.mix(odd).count() == 4
