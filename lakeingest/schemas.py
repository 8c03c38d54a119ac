"""Declared column layouts of the lake's tables."""

from __future__ import annotations

# Complaint-ranking columns after the source bookkeeping columns, with their types.
RANKING_COLUMNS = (
    ("ano", "int"),
    ("trimestre", "string"),
    ("categoria", "string"),
    ("tipo", "string"),
    ("cnpj_if", "string"),
    ("instituicao_financeira", "string"),
    ("indice", "double"),
    ("quantidade_de_reclamacoes_reguladas_procedentes", "bigint"),
    ("quantidade_de_reclamacoes_reguladas_outras", "bigint"),
    ("quantidade_de_reclamacoes_nao_reguladas", "bigint"),
    ("quantidade_total_de_reclamacoes", "bigint"),
    ("quantidade_total_de_clientes_ccs_e_scr", "bigint"),
    ("quantidade_de_clientes_ccs", "bigint"),
    ("quantidade_de_clientes_scr", "bigint"),
)

# Natural key of a published ranking row.
RANKING_KEY = ("cnpj_if", "ano", "trimestre", "categoria", "tipo")

# Employer-review columns, in published order, with their types (column 21 is segmento or cnpj).
REVIEW_COLUMNS = (
    ("employer_name", "string"),
    ("reviews_count", "int"),
    ("culture_count", "int"),
    ("salaries_count", "int"),
    ("benefits_count", "int"),
    ("employer_website", "string"),
    ("employer_headquarters", "string"),
    ("employer_founded", "double"),
    ("employer_industry", "string"),
    ("employer_revenue", "string"),
    ("url", "string"),
    ("geral", "double"),
    ("cultura_e_valores", "double"),
    ("diversidade_e_inclusao", "double"),
    ("qualidade_de_vida", "double"),
    ("alta_lideranca", "double"),
    ("remuneracao_e_beneficios", "double"),
    ("oportunidades_de_carreira", "double"),
    ("recomendam_para_outras_pessoas_pct", "double"),
    ("perspectiva_positiva_da_empresa_pct", "double"),
    ("segmento", "string"),
    ("cnpj", "string"),
    ("nome", "string"),
    ("match_percent", "string"),
)

# Review columns shared by the raw and trusted layers (before the segment/tax-id column).
REVIEW_SCORE_COLUMNS = tuple(name for name, _ in REVIEW_COLUMNS[:20])

# Registry file columns, in header order.
REGISTRY_COLUMNS = ("segmento", "cnpj", "nome")
