-- An aggregate expression: the mean risk_score, rounded half-up to eight decimals.
(
    sign(sum(risk_score))
    * (((abs(sum(risk_score)) * 10000)::HUGEINT * 20000 + count(risk_score))
        // (2 * nullif(count(risk_score), 0)))
)::DECIMAL(38, 0) * 0.00000001
