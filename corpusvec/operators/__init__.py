"""DataFrame -> DataFrame operators: counting, vocabulary, pairs, matrix, factorisation, audits."""
