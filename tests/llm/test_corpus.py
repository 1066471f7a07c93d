"""The text corpus operators against plain versions of the same rules, on small rows that include odd ones.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import itertools
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from encore.llm import (byte_bpe, jobs, packing, quality_model, quality_rules, secret_scan, set_join, token_counts,
                        token_files, toxicity, vector_dedup)
from encore.llm.samples import may_learn_from
from encore.llm.texts import tokenizer_file
from encore.llm.words import text_encoder
from encore.session import run_folder

TOKENIZER = tokenizer_file(jobs.BYTE_BPE)
WORDS = "the river carries old boats past quiet houses while rain falls on green hills and birds sing".split()
ODD_TEXTS = [None, "", " ", "\n \n  x", "a", "naïve café 日本語 😀", "x" * 30_000, "one two " * 4_000,
             "tab\tand\r\nlines\n\n  end  ", "<|endoftext|> inside <|endoftext|>", "same text here", "same text here"]


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, one row twice, and columns named like those that operators add."""
    rows = [(i, text, "x", 1, -1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, ids string, label int, size int")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def library_ids(text: str | None) -> list[int]:
    with open(TOKENIZER, encoding="utf-8") as file:
        return text_encoder(file.read()).tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def test_token_counts_match_the_library(odd, empty):
    rows = token_counts.count_tokens(odd, TOKENIZER).collect()
    assert len(rows) == odd.count()
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library_ids(text)))
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0


def test_frequent_words_come_first(spark):
    docs = spark.createDataFrame([(i, "b a a a") for i in range(4)], "doc_id long, text string").repartition(3)
    assert token_counts.frequent_words(docs, size=1) == [" a"]


def test_byte_bpe_equals_tiktoken_and_round_trips(odd, empty):
    import tiktoken

    path = tokenizer_file(jobs.BYTE_RANKS)
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_and_decode(odd, path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert bytes(row.ids) == as_bytes(library.encode_ordinary(text))
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode_and_decode(empty, path).count() == 0
    encoder, rng = byte_bpe.BytePairEncoder(ranks), random.Random(3)
    for _ in range(3_000):
        text = "".join(rng.choices([*"aabcdeinrst '!\n", "th", "ing", "é", "日", "  "], k=rng.randrange(30)))
        assert encoder.encode(text) == as_bytes(library.encode_ordinary(text))


def test_ranks_file_format():
    assert byte_bpe.read_ranks(base64.b64encode(b"ab") + b" 7\n") == {b"ab": 7}


def test_packing_keeps_every_token_in_place(odd, empty):
    rows = packing.pack_documents(odd, TOKENIZER, capacity=64).collect()
    documents = collections.defaultdict(list)
    for row in rows:
        documents[row.doc_id].append(row)
    assert set(documents) == set(range(len(ODD_TEXTS)))
    for doc_id, pieces in documents.items():
        ids = [*library_ids(ODD_TEXTS[doc_id]), 2]
        copies = 2 if doc_id == 5 else 1
        assert len(pieces) == copies * -(-len(ids) // 64)
        for row in pieces:
            assert bytes(row.ids) == as_bytes(ids[row.start:row.start + row.length])
            assert row.piece == 0 or row.length == 64
    sequences = collections.defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_two_documents_replace_a_sequences_shortest():
    # Greedy filling takes 6 and 3 and leaves a gap of 1; 2 and 2 fill it.
    assert sorted(packing.best_two_fit(np.array([6, 3, 2, 2]), 10)[0]) == [0, 2, 3]
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1025, 3_000)
    sequences = packing.best_two_fit(lengths, 1024)
    assert sorted(at for s in sequences for at in s) == list(range(3_000))
    assert all(lengths[s].sum() <= 1024 for s in sequences)
    assert len(sequences) <= 1.02 * lengths.sum() / 1024 + 1


def test_token_files_round_trip_in_order(spark, odd, empty):
    folder = run_folder(spark, "test-token-files")
    docs = odd.dropDuplicates(["doc_id"]).repartition(3)
    token_files.write_token_files(docs, TOKENIZER, folder)
    rows = (token_files.read_token_files(spark, folder).join(token_files.file_starts(spark, folder), "file")
            .orderBy("doc_id").collect())
    start = 0
    for doc_id, row in enumerate(rows):
        ids = [*library_ids(ODD_TEXTS[doc_id]), 0]
        assert (row.doc_id, row.file_start + row.first, bytes(row.ids)) == (doc_id, start, as_bytes(ids))
        start += len(ids)
    assert len(rows) == len(ODD_TEXTS)
    chosen = token_files.read_chosen(spark, folder, docs.where("doc_id in (3, 8)")).collect()
    assert {r.doc_id: bytes(r.ids) for r in chosen} == {i: as_bytes([*library_ids(ODD_TEXTS[i]), 0]) for i in (3, 8)}
    none = run_folder(spark, "test-token-files")
    token_files.write_token_files(empty, TOKENIZER, none)
    assert token_files.read_token_files(spark, none).count() == 0


def test_damaged_records_are_noticed():
    record = bytearray(token_files.frame(7, np.array([1, 70_000], dtype="<u4")))
    assert token_files.read_frame(memoryview(record), 0)[1].tolist() == [1, 70_000]
    for at in (0, 15):
        damaged = record.copy()
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            token_files.read_frame(memoryview(damaged), 0)


def test_pattern_findings():
    # Invented credentials.
    key, digest = "AKIA" + "Q7" * 8, "0f" * 13
    text = f'é PassWord = "hunter22", token: ab token:token: abcdefg {key} {digest} AKIASHORT'
    found = [(kind, text[start:end]) for start, end, kind in secret_scan.pattern_spans(text)]
    assert found == [("assign", 'PassWord = "hunter22'), ("access", key), ("hex", digest)]


def test_network_finds_values_like_those_it_learned(spark, odd, empty):
    rng = random.Random(5)
    secret = ["".join(rng.choices("0123456789abcdef", k=20)) for _ in range(150)]  # too short for the pattern
    texts = [f"{prose(i, 12)} password={value} {prose(i + 500, 5)} build-{i}-release-notes {prose(i, 4)}"
             for i, value in enumerate(secret)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    network = secret_scan.train_network(*secret_scan.labelled_findings(docs))
    unnamed = spark.createDataFrame([(0, f"see {secret[0][::-1]} there"), (1, "see build-77-release-notes there")],
                                    "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.find_secrets(unnamed, network).collect()}
    assert found == {0: ["learned"], 1: []}
    masked = secret_scan.redact_secrets(docs, network).collect()
    assert not any(value in row.text for value, row in zip(secret, masked))
    assert secret_scan.find_secrets(odd, network).count() == odd.count()
    assert [r.text for r in secret_scan.redact_secrets(odd, None).where("doc_id < 2").orderBy("doc_id").collect()] == [None, ""]
    assert secret_scan.train_network(*secret_scan.labelled_findings(empty)) is None


def test_rare_findings_are_learned_from(spark):
    # Invented passwords, one in 2,000 documents.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id % 2000 = 0, concat('password=', left(md5(string(id)), 20)), "
                                          "concat('build-', id, '-release-notes')) AS text")
    codes, labels = secret_scan.labelled_findings(docs, findings=100)
    assert (labels.sum(), len(labels), len(codes)) == (15, 115, 115)


def test_threshold_keeps_keys_without_an_introduction():
    # Invented passwords and keys. The values alone tell nothing, so that a threshold of one half would lose most.
    rng = random.Random(6)
    words, plain = (["".join(rng.choices("abcdefghij0123", k=14)) for _ in range(1_500)] for _ in range(2))
    windows = [secret_scan.character_windows(f"the {'password=' * secret}{word}", [(4 + 9 * secret, 18 + 9 * secret)])[0]
               for secret, group in ((1, words[:1_000]), (0, plain)) for word in group]
    network = secret_scan.train_network(np.concatenate(windows), np.repeat([1.0, 0.0], [1_000, 1_500]))
    unseen = np.concatenate([secret_scan.character_windows(f"the {word}", [(4, 18)])[0] for word in words[1_000:]])
    assert (network.probabilities(unseen) >= network.threshold).mean() > 0.95


def test_unlabelled_keys_are_no_counterexamples():
    # Invented keys of kinds that no pattern covers.
    text = "use ghp_16Cz7eQ42Fb92Kc69xT27Lw0c83 or eyJhbGciOiJIUzI1NiIsInR5cCI6IkpXVCJ9 with build-2024-release-notes"
    others, secrets = secret_scan.labelled_windows(text)
    assert [bytes(w[secret_scan.BEFORE:]).rstrip(b"\0") for w in others] == [b"build-2024-release-notes"] and not len(secrets)


def test_keys_are_found_at_the_end_of_long_paths_and_without_digits():
    # Invented keys; words in paths are no secrets.
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def key() -> str:
        return "".join(rng.choices(letters + "0123456789" * rng.randrange(2), k=24))

    def path(parts: int) -> str:
        return "/".join(rng.choice(WORDS) for _ in range(parts))

    found = [secret_scan.labelled_windows(f"{prose(i, 5)} password={key()} {path(4 + i % 20)} {prose(i, 3)}") for i in range(600)]
    others, secrets = (np.concatenate(windows) for windows in zip(*found))
    scan = secret_scan.secret_scanner(secret_scan.train_network(
        np.concatenate([others, secrets]), np.repeat([0.0, 1.0], [len(others), len(secrets)])))
    long = [f"see {path(15)}/{key()} there" for _ in range(100)]
    plain = [f"see {path(15)} there" for _ in range(100)]
    undivided = [f"see {''.join(rng.choices(letters, k=24))} there" for _ in range(100)]
    assert min(sum(bool(scan(text)) for text in texts) for texts in (long, undivided)) > 90
    assert sum(bool(scan(text)) for text in plain) < 10


def test_overlapping_spans_are_masked_once():
    assert secret_scan.redact("abcdefgh", [(1, 4), (2, 6)], "*") == "a*gh"


def brute_force_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int]]:
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = {i: shingles(text) for i, text in texts.items()}, {i: i for i in texts}
    links = collections.Counter()
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], links[i]) for i in texts}


def test_similar_documents_match_brute_force(spark, odd, empty, monkeypatch):
    rng, texts = random.Random(8), dict(enumerate(ODD_TEXTS))
    passage = prose(99, 60)
    for family in range(6):  # copies with up to 12 changed words each, and a passage that all families share
        base = prose(family, 150).split()
        for _ in range(25):
            words = base.copy()
            for at in rng.sample(range(len(words)), rng.randrange(12)):
                words[at] = f"w{rng.randrange(10_000)}"
            texts[len(texts)] = " ".join(words) + ("\n" + passage if family % 2 else "")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(set_join, "BLOCK", 10)  # so that large meetings are dealt into blocks
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in set_join.similar_documents(docs).collect()}
    assert found == brute_force_groups(texts)
    assert set_join.similar_documents(odd).count() == odd.count()
    assert set_join.similar_documents(empty).count() == 0


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 24))
    vectors = [(c + rng.normal(size=24) * rng.uniform(0, 0.3)).tolist() for c in np.repeat(centres, 15, axis=0)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 24, [float("nan")] * 24,
                [None] * 24, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(3)
    monkeypatch.setattr(vector_dedup, "BAND", 50)  # so that bands meet
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    sound = {i: np.array(v + [0.0] * (24 - len(v))) for i, v in enumerate(vectors)
             if v and None not in v and np.isfinite(v).all() and any(v)}
    links, group = collections.Counter(), {i: i for i in range(len(vectors))}
    for a, b in itertools.combinations(sound, 2):
        if sound[a] @ sound[b] / np.linalg.norm(sound[a]) / np.linalg.norm(sound[b]) >= 0.95:
            links.update((a, b))
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert found == {i: (links[i], group[i]) for i in range(len(vectors))}
    assert vector_dedup.near_duplicate_vectors(frame.where("vec_id < 0")).count() == 0


def test_context_changes_what_an_insult_means():
    model = toxicity.ToxicityModel(toxicity.INSULTS, toxicity.STARTING_WEIGHTS)
    kinds = {text: {k for k, n in zip(toxicity.MATCHES, model.matches(text)) if n}
             for text in ("you idiot", "such an idiot", "not an idiot", "she said idiot", "idiotic. you", "videoidiot")}
    assert kinds == {"you idiot": {"insult", "aimed insult"}, "such an idiot": {"insult"}, "not an idiot": {"denied"},
                     "she said idiot": {"quoted"}, "idiotic. you": {"insult"}, "videoidiot": set()}


def labelled(spark, bad_text, column):
    texts = [prose(i) if i % 4 else bad_text(i) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", f"cast(doc_id % 4 {'=' if column == 'toxic' else '<>'} 0 as int) AS {column}")
    return docs, labels


def accuracy(scored, labels, column, limit):
    rows = scored.join(labels, "doc_id").where(~may_learn_from()).collect()
    assert len(rows) > 100
    return sum((r.score >= limit) == bool(r[column]) for r in rows) / len(rows)


def test_toxicity_on_documents_kept_from_training(spark, odd, empty):
    # "Grobnix" stands for an insult that only the labels reveal.
    docs, labels = labelled(spark, lambda i: f"{prose(i, 30)} What a grobnix{'en' * (i % 3)} this is. {prose(i, 9)}", "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    assert any("grobnix".startswith(stem) or stem.startswith("grobnix") for stem in model.insults)
    assert accuracy(docs.select("doc_id", toxicity.toxicity_score(model).alias("score")), labels, "toxic", 0.3) > 0.97
    scores = odd.select(toxicity.toxicity_score(model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores) and len(scores) == odd.count()
    unlabelled = toxicity.fit_toxicity(empty, labels.where("false"))
    assert unlabelled.score("you worthless idiot") > 0.3 > unlabelled.score("a fine day")


def test_every_stem_that_passes_is_learned(spark):
    # Made-up words that only documents labelled toxic have.
    words = {"".join(letters) for letters in itertools.islice(itertools.product("abcdefgh", repeat=8), 0, 1_050_000, 50)}
    rows = [(" ".join(words), 1)] * 4 + [("fine", 0)] * 400
    stems = toxicity.learned_stems(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(words) == 21_000 and all(any(word[:n] in stems for n in range(4, 9)) for stems in [set(stems)] for word in words)


def test_quality_on_documents_kept_from_training(spark, odd, empty):
    docs, labels = labelled(spark, lambda i: ("BUY NOW!! " if i % 8 else "cell | cell2 | ") * 30, "quality")
    model = quality_model.fit_quality(docs, labels)
    assert model.rules
    scored = docs.select("doc_id", quality_model.text_statistics().alias("s")).select("doc_id", model.score("s").alias("score"))
    assert accuracy(scored, labels, "quality", 0.7) > 0.97
    scores = odd.select(quality_model.text_statistics().alias("s")).select(model.score("s").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores) and len(scores) == odd.count()
    assert not quality_model.fit_quality(empty, labels.where("false")).rules


def test_line_rules_match_plain_counts(spark, odd, empty):
    docs, labels = labelled(spark, lambda i: "\n".join(f"* {w} | {w} | # {i}" for w in WORDS), "quality")
    field = quality_rules.fit_line_field(docs, labels)
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, field).collect()}
    assert kept == {i: i % 4 != 0 for i in range(800)}
    for row in quality_rules.apply_rules(odd, field).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = collections.Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality_rules.apply_rules(empty, quality_rules.fit_line_field(empty, labels.where("false"))).count() == 0


def test_line_rules_learn_from_the_end_of_long_texts(spark):
    footer = "\n".join(f"* {w} | {w} | #" for w in WORDS * 3)
    texts = ["\n".join(prose(100 * i + k, 8) for k in range(40)) + "\n" + (footer if i % 4 == 0 else prose(i)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = quality_rules.fit_line_field(docs, docs.selectExpr("doc_id", "int(doc_id % 4 <> 0) AS quality"))
    content = field.content(quality_rules.line_features(footer.split("\n"))[0])
    assert not content.any()


def test_footer_of_a_good_text_is_boilerplate(spark):
    footer = "\n".join(f"{w.upper()} | MENU | #" for w in WORDS[:4])
    texts = ["\n".join([*(prose(50 * i + k, 8) for k in range(6)), *([footer] * 4 if i % 4 == 0 else [])]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = quality_rules.fit_line_field(docs, docs.selectExpr("doc_id", "int(doc_id % 4 <> 0) AS quality"))
    row = quality_rules.apply_rules(spark.createDataFrame([(0, "\n".join([*(prose(k, 20) for k in range(9)), footer]))],
                                                          "doc_id long, text string"), field).first()
    assert 0.5 < row.content_share < 1 and row.kept


def test_token_counts_need_no_id_in_the_first_column(spark):
    docs = spark.createDataFrame([("one two", 3)], "text string, doc_id long")
    assert tuple(token_counts.count_tokens(docs, TOKENIZER).first()) == (3, 7, 2)


def test_likeliest_labels_are_those_of_full_search():
    rng = np.random.default_rng(2)
    for _ in range(50):
        field = quality_rules.LineField(rng.normal(size=len(quality_rules.FEATURES)), rng.normal(size=(2, 2)))
        features = rng.integers(0, 2, (rng.integers(1, 7), len(quality_rules.FEATURES))).astype(float)

        def total(labels):
            return (sum(s for s, label in zip(features @ field.weights, labels) if label)
                    + sum(field.follows[a, b] for a, b in zip(labels, labels[1:])))

        best = max(itertools.product((0, 1), repeat=len(features)), key=total)
        assert field.content(features).tolist() == [bool(x) for x in best]


def test_pipeline_drops_masks_and_packs(spark):
    folder = run_folder(spark, "test-corpus")
    texts = {i: prose(i) for i in range(300)}
    texts |= {i: f"{prose(i, 20)} You worthless idiot. {prose(i, 20)} You pathetic loser." for i in range(300, 360)}
    texts |= {i: "BUY NOW!! " * 40 for i in range(360, 420)}
    texts |= {420: texts[7], 421: texts[8] + " extra", 422: f"{prose(422)} password=Zx81kQ99 {prose(423)}", 423: None}
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    rows.append(rows[9])  # delivered twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 420").selectExpr("doc_id", "int(doc_id < 360) AS quality", "int(doc_id BETWEEN 300 AND 359) AS toxic") \
        .write.parquet(f"{folder}/labels.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, folder).write.parquet(f"{folder}/{name.replace(' ', '-')}")
        kept = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
        assert kept.columns == docs.columns
    left = {r.doc_id: r for r in kept.collect()}
    assert kept.count() == len(left)
    assert {*range(300), 422} <= set(left) <= {*range(300), 422, 423}
    assert "Zx81kQ99" not in left[422].text and left[422].n_chars == len(left[422].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r.doc_id for r in packed.collect()} == set(left)


def test_jobs_return_a_row_per_document(spark, small_dir):
    count = jobs.documents(spark, small_dir).count()
    for job in (jobs.secret_report, jobs.token_count_report, jobs.token_file_round_trip, jobs.byte_bpe_round_trip):
        assert job(spark, small_dir).select("doc_id").distinct().count() == count
    text = {r.doc_id: r.text for r in jobs.documents(spark, small_dir).collect()}
    for row in jobs.packed_sequences(spark, small_dir).where("piece = 0").limit(20).collect():
        assert row.ids_crc32 == zlib.crc32(as_bytes([*library_ids(text[row.doc_id]), 2][:row.length]))
