"""DuckDB reference queries for the jobs in :mod:`evaluation`."""

_EVALUATION_CTES = """
    WITH predicted AS (
        SELECT model_name, phase, if(phase = 'cv', fold, 0) AS part, true_class, probabilities,
               (list_position(probabilities, list_max(probabilities)) - 1)::INT AS predicted_class
        FROM eval_scores WHERE true_class IS NOT NULL AND probabilities IS NOT NULL AND part IS NOT NULL),
    classes AS (
        SELECT DISTINCT model_name, phase, part, unnest([true_class, predicted_class]) AS class_index FROM predicted),
    against_class AS (SELECT * FROM predicted JOIN classes USING (model_name, phase, part)),
    per_class AS (
        SELECT model_name, phase, part, class_index, count(*) FILTER (true_class = class_index) AS support,
               count(*) FILTER (predicted_class = class_index) AS n_predicted,
               count(*) FILTER (true_class = class_index AND predicted_class = class_index) AS n_correct,
               n_correct / greatest(n_predicted, 1) AS class_precision,
               n_correct / greatest(support, 1) AS class_recall,
               if(n_correct = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1
        FROM against_class GROUP BY model_name, phase, part, class_index),
    metrics AS (
        SELECT model_name, phase, part, sum(support)::BIGINT AS n, sum(n_correct) / n AS accuracy,
               sum(support * class_precision) / n AS weighted_precision,
               sum(support * class_recall) / n AS weighted_recall,
               sum(support * class_f1) / n AS weighted_f1, avg(class_f1) AS macro_f1
        FROM per_class GROUP BY model_name, phase, part),
    ranked AS (
        SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank FROM against_class
        WINDOW upward AS (PARTITION BY model_name, phase, part, class_index ORDER BY probabilities[class_index + 1])),
    areas AS (
        SELECT model_name, phase, part, class_index, count(*) FILTER (true_class = class_index) AS positives,
               count(*) - positives AS negatives,
               (avg(mid_rank) FILTER (true_class = class_index) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
        FROM ranked GROUP BY model_name, phase, part, class_index HAVING positives > 0),
    weighted_areas AS (
        SELECT model_name, phase, part, coalesce(sum(positives * auc) / sum(positives), 0) AS weighted_auc
        FROM areas GROUP BY ALL)"""

TEST_METRICS = f"{_EVALUATION_CTES} SELECT * EXCLUDE (phase, part) FROM metrics WHERE phase = 'test'"

CLASS_METRICS = f"{_EVALUATION_CTES} SELECT * EXCLUDE (phase, part) FROM per_class WHERE phase = 'test'"

CONFUSION_MATRIX = f"""
    {_EVALUATION_CTES},
    grid AS (
        SELECT model_name, phase, down.class_index AS true_class, across.class_index AS predicted_class, down.support
        FROM per_class down JOIN classes across USING (model_name, phase) WHERE phase = 'test')
    SELECT model_name, true_class, predicted_class, count(part) AS n, n / greatest(support, 1) AS row_share
    FROM grid LEFT JOIN predicted USING (model_name, phase, true_class, predicted_class)
    GROUP BY model_name, true_class, predicted_class, support"""

ROC_AUC_SCORES = f"""
    {_EVALUATION_CTES}
    SELECT * EXCLUDE (phase, part) FROM areas JOIN weighted_areas USING (model_name, phase, part)
    WHERE phase = 'test'"""

LEADERBOARD = f"""
    {_EVALUATION_CTES}
    SELECT model_name, count(*)::INT AS n_folds,
           avg(accuracy) AS accuracy_mean, stddev_pop(accuracy) AS accuracy_std,
           avg(weighted_precision) AS precision_mean, stddev_pop(weighted_precision) AS precision_std,
           avg(weighted_recall) AS recall_mean, stddev_pop(weighted_recall) AS recall_std,
           avg(weighted_f1) AS f1_mean, stddev_pop(weighted_f1) AS f1_std,
           avg(weighted_auc) AS roc_auc_mean, stddev_pop(weighted_auc) AS roc_auc_std,
           (row_number() OVER (ORDER BY round(f1_mean, 9) DESC, model_name))::INT AS place
    FROM metrics JOIN weighted_areas USING (model_name, phase, part) WHERE phase = 'cv' GROUP BY model_name"""

OVERFIT_GAPS = f"""
    {_EVALUATION_CTES},
    train AS (SELECT * FROM metrics WHERE phase = 'train'),
    test AS (SELECT * FROM metrics WHERE phase = 'test')
    SELECT model_name, train.accuracy AS train_accuracy, test.accuracy AS test_accuracy,
           train_accuracy - test_accuracy AS accuracy_gap, train.macro_f1 AS train_f1, test.macro_f1 AS test_f1,
           train_f1 - test_f1 AS f1_gap, test_f1 - (SELECT macro_f1 FROM test WHERE model_name = 'forest') AS f1_gain
    FROM train FULL JOIN test USING (model_name)"""

FREQUENTLY_MISCLASSIFIED_SAMPLES = """
    WITH predicted AS (
        SELECT sample_id, phase, true_class, probabilities[true_class + 1] AS true_probability,
               nullif(list_position(probabilities, list_max(probabilities)) - 1, true_class)::INT AS mistake,
               count(mistake) OVER (PARTITION BY sample_id, phase, true_class, mistake) AS n_alike
        FROM eval_scores WHERE phase IN ('cv', 'test') AND true_class IS NOT NULL AND probabilities IS NOT NULL)
    SELECT sample_id, phase, true_class, count(*)::INT AS n_models, count(mistake)::INT AS n_wrong,
           n_wrong = n_models AS always_wrong, first(mistake ORDER BY n_alike DESC, mistake) AS mistaken_for,
           avg(true_probability) AS mean_true_probability
    FROM predicted GROUP BY sample_id, phase, true_class HAVING 2 * n_wrong > n_models"""
