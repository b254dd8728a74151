"""Surrogates for personal data that is hard to replace. All of it is made up for the test."""

from snapdiff.llm import surrogates


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_secrets_without_letters_or_all_in_use_get_surrogates(spark):
    texts = ["password=****", "token=$", *[f"secret={k}" for k in range(10)]]
    new = replaced(spark, texts)
    assert len(set(new)) == len(texts) and not set(new) & set(texts)
    assert all(a.split("=")[0] == b.split("=")[0] for a, b in zip(new, texts))


def test_whole_names_go_and_their_words_keep_one_surrogate(spark):
    text = ("Frau Anna Schmidt, Mr John Smith, Mr McDonald, Herr von Berg, Mr J. Smith. Smith said that Anna left SMITH's "
            "house; Blacksmith and Smithson did not.")
    new, other = replaced(spark, [text, "Smith and Anna"])
    words = new.replace(",", "").replace(".", "").split()
    for old in ("Anna", "Schmidt", "John", "Smith ", "Donald", "Berg", "SMITH"):
        assert old not in new
    assert words[5] == words[13] == words[14] and words[1] == words[17]
    assert words[19] == words[5].upper() + "'s" and words[8:10] == ["Herr", "von"]
    assert new.endswith("house; Blacksmith and Smithson did not.") and other == "Smith and Anna"


def test_phone_numbers_of_several_countries(spark):
    numbers = ["+1 (202) 555-1015", "202-555-1015", "+49 30 1234567", "+49 (0)30 123456", "030 1234567", "0171/1234567",
               "(030) 123 45 67", "+33 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89", "0612345678", "+34 912 345 678",
               "912 345 678", "91 234 56 78", "612 34 56 78", "0034 612345678", "020 7946 0958", "+7 495 123-45-67"]
    others = ["01.02.2024", "2024-01-02", "700 000 000", "912.345.678", "3.14159265", "1234567890", "0.0123456789"]
    new = replaced(spark, [f"call {n} now" for n in numbers + others])
    for old, text in zip(numbers, new):
        assert old not in text and len(text) == len(old) + 9
        code = old[:3] if old[0] == "+" else old[:2] if old[0] == "0" else ""
        assert text.startswith(f"call {code}")
    assert new[len(numbers):] == [f"call {n} now" for n in others]


def test_secrets_with_an_at_sign_stay_secrets(spark):
    texts = ["password=P@ss1", "password=p@ss1", "token=bob@x.org", "bob@x.org"]
    new = replaced(spark, texts)
    assert len(set(new)) == len(texts) and not set(new) & set(texts)
    assert [t.split("=")[0] for t in new[:3]] == ["password", "password", "token"]
    assert not any(t.endswith(".example") for t in new[:3]) and new[3].endswith(".example")
