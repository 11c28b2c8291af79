-- One column per class probability.
SELECT score_id, predicted, probabilities[1] AS prob_0, probabilities[2] AS prob_1, probabilities[3] AS prob_2
FROM scoring_log
