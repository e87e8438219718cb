"""The chargeback fraud score on rows after the training cut-off: held-out ROC AUC."""

from pyspark.sql import functions as F

from blockpulse.plans import fraud as fraud_plans


def roc_auc(scores, labels):
    """Probability that a positive outranks a negative; ties count half."""
    pairs = sorted(zip(scores, labels))
    n_pos = sum(labels)
    n_neg = len(labels) - n_pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        mid = (i + 1 + j) / 2
        rank_sum += mid * sum(lbl for _, lbl in pairs[i:j])
        i = j
    return (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_score_ranks_reported_fraud_high(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = fraud_plans.chargeback_fraud_model(spark, tables)
    labels = fraud_plans.chargeback_labels(spark, tables).select("seq")
    rows = scored.join(labels.withColumn("y", F.lit(1)), "seq", "left").collect()
    scores = [r.score for r in rows]
    ys = [1 if r.y else 0 for r in rows]
    assert all(0.0 <= s <= 1.0 for s in scores)
    assert len({r.seq for r in rows}) == len(rows)
    assert sum(ys) >= 20 and len(ys) - sum(ys) >= 20
    assert roc_auc(scores, ys) >= 0.85
