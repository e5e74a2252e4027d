"""Declared table contracts: column types, NOT NULL rules, lengths and defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (BooleanType, DataType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

# The 85 result-amount measures of the amounts table, in declared column order.
AMOUNT_MEASURES = [
    "authorization_required", "referral_required", "adjusted_contract_amount",
    "alternate_course_member_expense", "anesthesia_base_units", "authorization_cost",
    "authorization_units", "balance_billable", "benefit_contract_value_rate",
    "benefit_limit_amount", "benefit_limit_anesthesia_base_units",
    "benefit_limit_bna_conversion_factor", "benefit_limit_cpt_multiplier",
    "benefit_limit_gpci_malpractice_expense_rvu", "benefit_limit_gpci_practice_expense_rvu",
    "benefit_limit_gpci_work_rvu", "benefit_limit_malpractice_expense_rvu",
    "benefit_limit_medical_conversion_factor", "benefit_limit_practice_expense_rvu",
    "benefit_limit_rvu", "benefit_limit_total_anesthesia_units", "benefit_limit_work_rvu",
    "billed_code_contract_amount", "bna_conversion_factor", "cob_payment_excess_amount",
    "code_depreciation_base_amount", "code_depreciation_percent", "code_depreciation_rank",
    "coinsurance_amount", "coinsurance_percent", "contract_amount", "contracted_copay_amount",
    "copay_amount", "cpt_multiplier", "daily_limit_rank", "deductible_amount", "eligible_units",
    "eligible_visits", "exceeds_contract_amount", "expected_payment_amount", "expected_rvu",
    "externally_priced_amount", "ffs_equiv_bna_conversion_factor", "ffs_equiv_cpt_multiplier",
    "ffs_equiv_gpci_malpractice_expense_rvu", "ffs_equiv_gpci_practice_expense_rvu",
    "ffs_equiv_gpci_work_rvu", "ffs_equiv_malpractice_expense_rvu",
    "ffs_equiv_medical_conversion_factor", "ffs_equiv_practice_expense_rvu", "ffs_equiv_rvu",
    "ffs_equiv_work_rvu", "ffs_equivalent_amount", "first_coverage_distribution_amount",
    "first_coverage_provider_amount", "gpci_malpractice_expense_rvu",
    "gpci_practice_expense_rvu", "gpci_work_rvu", "indemnity_amount", "ineligible_amount",
    "malpractice_expense_rvu", "medical_conversion_factor", "member_expense_amount",
    "missing_authorization_penalty_amount", "mips_negative_adjustment_amount",
    "mips_positive_adjustment_amount", "sequestration_adjustment_amount",
    "exceeds_billed_amount", "net_payment", "pre_existing_condition_penalty_amount",
    "practice_expense_rvu", "provider_discount", "provider_responsibility_amount",
    "referral_cost", "referral_units", "rvu", "savings_amount", "supp_plan_covered_amount",
    "total_anesthesia_units", "total_member_responsibility", "visits", "withhold_amount",
    "withhold_percent", "work_rvu", "write_off_amount",
]

MONEY = DecimalType(19, 4)


@dataclass(frozen=True)
class Column:
    name: str
    data_type: DataType
    nullable: bool = True
    max_length: int | None = None
    default: str | None = None  # 'one', 'user' or 'now': filled only when omitted


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: list[Column] = field(default_factory=list)
    key: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.data_type, c.nullable) for c in self.columns])

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


AMOUNTS = TableContract(
    name="adjudication_result_amount",
    columns=[
        Column("adjudication_result_amount_id", LongType(), nullable=False),
        Column("claim_procedure_id", LongType(), nullable=False),
        Column("plan_iteration_index", IntegerType(), nullable=False, default="one"),
        *[Column(m, MONEY) for m in AMOUNT_MEASURES],
        Column("is_capitated", BooleanType()),
        Column("active", BooleanType(), nullable=False),
        Column("created_user_name", StringType(), nullable=False, max_length=128,
               default="user"),
        Column("created_date", TimestampNTZType(), nullable=False, default="now"),
        Column("modified_user_name", StringType(), nullable=False, max_length=128,
               default="user"),
        Column("modified_date", TimestampNTZType(), nullable=False, default="now"),
    ],
    key=["adjudication_result_amount_id"],
)
