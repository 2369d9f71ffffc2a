-- Every raw transaction, cleaned, with the rules that it breaks.
WITH unjudged AS (FROM raw_transactions),
uncleaned AS ${judged}
FROM ${cleaned}
