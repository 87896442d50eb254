from clickscope.llm import templates
from tests.llm.rows import documents

QUESTION = "A train leaves the old station at 9 and travels 120 km before it meets Anna who has 3 apples and 120 coins in her bag."
CHANGED = "A train leaves the old station at 7 and travels 450 miles before it meets Bertram who has 8 apples and 450 coins in her bag."
MIXED_UP = "A train leaves the old station at 7 and travels 450 miles before it meets Bertram who has 8 apples and 451 coins in her bag."
FILLER = "Nothing in this sentence has to do with any question that was asked anywhere before. "


def found(spark, texts, items=(QUESTION,)):
    bench = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, slots string")
    return {(r.doc_id, r.item_id) for r in templates.contaminated(documents(spark, texts), bench).collect()}


def test_exact_and_changed_questions(spark):
    texts = [FILLER * 3 + QUESTION + " " + FILLER, FILLER + CHANGED, FILLER * 5, None, "", QUESTION[:60], "x " * 50000 + CHANGED]
    assert found(spark, texts) == {(0, 0), (1, 0), (6, 0)}


def test_values_must_be_consistent(spark):
    # 120 stands for both 450 and 451 here.
    assert found(spark, [MIXED_UP]) == set()


def test_a_contradiction_costs_only_its_windows(spark):
    # One of two equal numbers differs in an exact copy, and two numbers that were equal by chance differ in a changed one.
    longer = QUESTION + " She wants to share all of them with the other people who are waiting at the next stop."
    edited = QUESTION.replace("120 coins", "121 coins")
    changed = longer.replace("120 km", "450 km").replace("120 coins", "80 coins").replace("Anna", "Bertram")
    assert found(spark, [edited, changed], [QUESTION, longer]) >= {(0, 0), (1, 1)}


def test_names_that_open_sentences(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples at the market. How many apples does Tom have now?"
    changed = "Bob has 7 apples. Bob buys 4 more apples at the market. How many apples does Bob have now?"
    only_first = "Tom walks to the old market and buys 3 apples. Tom eats one of them there. How many are left?"
    other = only_first.replace("Tom", "Bob")
    assert found(spark, [changed, other, item.lower()], [item, only_first]) >= {(0, 0), (1, 1)}
    assert found(spark, [only_first.lower()], [only_first]) == {(0, 0)}


def test_odd_benchmarks(spark):
    assert found(spark, [QUESTION, "too short"], ["too short", None, "", QUESTION, QUESTION]) == {(0, 3), (0, 4), (1, 0)}
    assert found(spark, [], [QUESTION]) == set() and found(spark, [QUESTION], []) == set()


def test_clean_rows_stay_with_their_columns(spark):
    docs = documents(spark, [QUESTION, FILLER, None])
    kept = templates.drop_contaminated(docs, spark.createDataFrame([(0, QUESTION)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_rows_are_judged_by_their_own_text(spark):
    docs = documents(spark, [QUESTION, FILLER, QUESTION]).selectExpr("if(doc_id = 2, null, 1L) as doc_id", "text")
    kept = templates.drop_contaminated(docs, spark.createDataFrame([(0, QUESTION)], "item_id long, text string"))
    assert [r.text for r in kept.collect()] == [FILLER]


def test_items_without_a_template_window(spark):
    items = ["Name the capital city", "Yes", "12 7 300 45 8 99 1 6", QUESTION]
    texts = [FILLER + "name the capital city. " + FILLER, "Yes", "Yes, " + FILLER, FILLER + "12 7 300 45 8 99 1 6", "12 7 300 45 8 98 1 6", "name the capital", QUESTION]
    assert found(spark, texts, items) == {(0, 0), (1, 1), (3, 2), (6, 3)}


def test_texts_that_share_an_item_id(spark):
    bench = spark.createDataFrame([(1, QUESTION), (1, FILLER), (1, QUESTION), (1, None), (2, "")], "item_id int, text string")
    got = templates.contaminated(documents(spark, [QUESTION, FILLER, "Something else is written here."]), bench).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1.0), (1, 1, 1.0)]
