"""Rule tables that define how messy labels are read.

Every value here must stay exactly as written: the published figures depend on
them.  A different institution can pass its own ``Profile`` to the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Posting codes that are aliases of the head office when written alone.
HEAD_OFFICE_ALIASES = ("AUDGE", "COGLEG")

# Unit code of the head office and the unit codes that sit in the capital.
HEAD_OFFICE_CODE = "RE"
CAPITAL_CODES = ("CNAT", "ZN", "ZL", "CH", "CAL", "CTM")

# Upper-cased unit codes that mean "other / unknown" when classifying a unit.
OTHER_UNIT_CODES = ("-", "NAN", "OUTRO", "NÃO INFORMADO")

# Upper-cased posting texts (after trimming) that mean "other".
OTHER_POSTINGS = ("", "-", "NAN")

# Labels given to missing and unknown values.
NOT_INFORMED = "Não Informado"
OTHER = "Outro"
UNIT_TYPE_HEAD_OFFICE = "Reitoria"
UNIT_TYPE_CAPITAL = "Capital"
UNIT_TYPE_INLAND = "Interior"

# Grade rules: the first code found in the raw job title decides the grade.
GRADE_RULES = (
    ("Classe C", ("7014",)),
    ("Classe D", ("7012",)),
    ("Classe E", ("7010", "6470", "PCMED")),
)
DEFAULT_GRADE = "Classe D"
GRADES = ("Classe C", "Classe D", "Classe E")

# Job-title substitutions: case-insensitive literal replacements applied in this
# order after title-casing.  They expand abbreviations and restore accents.
TITLE_SUBSTITUTIONS = (
    ("Tec ", "Técnico "),
    ("Aux ", "Auxiliar "),
    ("Tecnico ", "Técnico "),
    ("Tecnologia Da Informacao", "Tecnologia da Informação"),
    ("Tec Da Informacao", "Tecnologia da Informação"),
    ("De Laboratorio", "de Laboratório"),
    ("Laboratorio", "Laboratório"),
    ("Em Administracao", "em Administração"),
    ("Em Contabilidade", "em Contabilidade"),
    ("Em Assuntos Educacionais", "em Assuntos Educacionais"),
    ("Em Enfermagem", "em Enfermagem"),
    ("Em Agropecuaria", "em Agropecuária"),
    ("Em Edificacoes", "em Edificações"),
    ("Em Eletrotecnica", "em Eletrotécnica"),
    ("Em Mecanica", "em Mecânica"),
    ("Em Quimica", "em Química"),
    ("Em Audiovisual", "em Audiovisual"),
    ("De Aluno", "de Aluno"),
    ("De Enfermagem", "de Enfermagem"),
    ("De Edificacoes", "de Edificações"),
    ("Bibliotecario-Documentalista", "Bibliotecário-Documentalista"),
    ("Pedagogo-Area", "Pedagogo"),
    ("Enfermeiro-Area", "Enfermeiro"),
    ("Engenheiro-Area", "Engenheiro"),
    ("Medico - Pcctae", "Médico"),
    ("Psicologo-Area", "Psicólogo"),
    ("Economista", "Economista"),
    ("Nutricionista-Habilitacao", "Nutricionista"),
    ("Odontologo", "Odontólogo"),
    ("Auditor", "Auditor"),
    ("Contador", "Contador"),
    ("Administrador", "Administrador"),
    ("Assistente Social", "Assistente Social"),
    ("Tradutor Interprete De Linguagem Sinais", "Tradutor e Intérprete de Libras"),
    ("Tecnologo-Formacao", "Tecnólogo"),
    ("Tecnologo Formacao", "Tecnólogo"),
    ("Tecnologo", "Tecnólogo"),
)

# Level rules: the first Roman numeral found as a substring decides the level.
# "VI" comes before "V" and "V" before "IV", so IV can never be reached.
LEVEL_SUBSTRING_ORDER = ("VI", "V", "IV", "III", "II", "I")
LEVEL_NUMERALS = ("I", "II", "III", "IV", "V", "VI")
LEVEL_PREFIX = "RSC-"
DEFAULT_LEVEL = "RSC-III"

# Spreadsheet cells that a CSV export turns into a missing value.
BLANK_CELL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")
BLANK_CELL_TEXT = "nan"

# Column-name terms that suggest personal data in a published table.
PII_TERMS = (
    "conclusao", "cpf", "descricao", "documentos", "e-mail", "email", "introducao",
    "matricula", "nome", "processo_anterior_id", "requisitos", "resumo", "siape", "texto",
)

# Roster size assumed when no roster is available.
DEFAULT_POPULATION = 1360

# Uptake bands of the dashboard: at least 50 is green, at least 30 is blue.
BAND_CUTS = (30.0, 50.0)

# Smallest published cell that the advisory privacy check accepts.
SMALL_CELL_K = 5

# Fixed values of the fact.
STATUS_GRANTED = "Deferido"

VERDICT_PASS = "APROVADO"
VERDICT_FAIL = "REPROVADO"

# File-name priority when choosing the batch to process.
LATEST_FILE_NAME = "raw_latest.json"


@dataclass(frozen=True)
class Profile:
    """A bundle of the rule tables, so that another institution can swap them."""

    head_office_aliases: tuple = HEAD_OFFICE_ALIASES
    head_office_code: str = HEAD_OFFICE_CODE
    capital_codes: tuple = CAPITAL_CODES
    other_unit_codes: tuple = OTHER_UNIT_CODES
    other_postings: tuple = OTHER_POSTINGS
    grade_rules: tuple = GRADE_RULES
    default_grade: str = DEFAULT_GRADE
    grades: tuple = GRADES
    title_substitutions: tuple = TITLE_SUBSTITUTIONS
    level_order: tuple = LEVEL_SUBSTRING_ORDER
    level_numerals: tuple = LEVEL_NUMERALS
    default_level: str = DEFAULT_LEVEL
    blank_cell_tokens: tuple = BLANK_CELL_TOKENS
    pii_terms: tuple = PII_TERMS
    default_population: int = DEFAULT_POPULATION
    extra: dict = field(default_factory=dict)


DEFAULT_PROFILE = Profile()
