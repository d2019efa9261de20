"""Declared schemas: raw tables as landed, and the JSON payloads inside them.

Schemas are Spark DDL strings, usable wherever Spark accepts a schema.
Payload scalars that may arrive as numbers or as numeric text are read as
strings and cast leniently afterwards, so a bad value becomes NULL instead
of failing the record.
"""

from __future__ import annotations

ENVELOPE = ("entity_id string, entity_type string, payload string, sync_metadata string, "
    "ingest_method string, event_type string, event_timestamp timestamp, payload_hash string, "
    "year string, month string, load_id string"
)

TABLES: dict[str, str] = {
    "order_log": ENVELOPE,
    "customer_log": ENVELOPE,
    "product_snapshots": ("entity_id string, entity_type string, ingest_method string, captured_at timestamp, "
        "capture_run_id string, modified_on string, payload_hash string, payload string, "
        "year string, month string"
    ),
    "stock_moves": ("entity_id string, issued_at timestamp, trans_type bigint, trans_type_name string, "
        "document_code string, variant_id bigint, product_id bigint, sku string, location_id bigint, "
        "import_quantity double, export_quantity double, onhand double, import_amount double, "
        "export_amount double, mac double, load_id string, ingested_at timestamp"
    ),
    "ledger_sales": ("source_file string, row_no int, voucher_no string, voucher_date date, posting_date date, "
        "invoice_no string, description string, customer_code string, product_code string, "
        "promo_mark string, quantity bigint, unit_price bigint, revenue_gross bigint, "
        "discount_amount bigint, cogs_account string, cogs_amount bigint, channel_code string, "
        "salesperson_name string, order_ref string, ingested_at timestamp"
    ),
    "ledger_postings": ("source_file string, row_no int, account string, offset_account string, voucher_no string, "
        "voucher_date date, posting_date date, description string, debit bigint, credit bigint, "
        "opening_balance bigint, debit_balance bigint, credit_balance bigint, ingested_at timestamp"
    ),
    "settlement_rows": ("source_file string, row_no int, row_grain string, order_code string, refund_request_code string, "
        "product_code string, order_placed_at string, payout_released_at string, payment_method string, "
        "total_paid_amount string, product_list_price string, refund_amount string, "
        "shipping_fee_paid_by_buyer string, shipping_fee_actual string, shipping_subsidy string, "
        "seller_voucher_discount string, fixed_fee string, service_fee string, payment_fee string, "
        "affiliate_fee string, vat_tax string, personal_income_tax string, voucher_code string, "
        "ingested_at timestamp"
    ),
    "crm_tasks": ("task_id string, party_id string, customer_id string, status string, priority int, "
        "assignee_email string, title string, due_at timestamp, created_at timestamp, "
        "completed_at timestamp, updated_at timestamp, claimed_action_types string, ingested_at timestamp"
    ),
    "crm_activities": ("activity_id string, task_id string, party_id string, customer_id string, staff_email string, "
        "activity_type string, outcome string, duration_s int, tag_name string, body string, "
        "occurred_at timestamp, created_at timestamp"
    ),
    "ingest_runs": ("asset_key string, run_id string, run_started_at timestamp, run_finished_at timestamp, "
        "status string, rows_written bigint, cursor_before string, cursor_after string"
    ),
    "label_rules": ("rule_id string, layer string, domain string, priority int, label string, feature string, "
        "op string, value string, value_to string, enabled boolean"
    ),
    "cash_budget": ("cashflow_line string, account_code string, period_month date, direction string, "
        "planned_amount bigint, item_type string, item_label string, item_target bigint, "
        "target_month date, updated_at timestamp"
    ),
}

# Tables of the null report; it was agreed before the ones below were captured.
RAW_TABLES = tuple(TABLES)

TABLES |= {
    "channel_spend": ("entry_id string, spend_date date, source_id string, spend_code string, campaign_id string, "
        "spend_amount bigint, clicks bigint, impressions bigint, ingested_at timestamp"
    ),
    "offer_log": ("ref_code string, event_type string, buyer_customer_id string, phone string, chat_uid string, "
        "is_gift boolean, campaign_id string, offer_code string, event_at timestamp, ingested_at timestamp"
    ),
    "ledger_sheets": ("source_file string, row_no int, cell_date string, voucher_no string, description string, "
        "offset_account string, debit bigint, credit bigint, debit_balance bigint, credit_balance bigint, "
        "ingested_at timestamp"
    ),
    "sales_plan": ("entry_id string, entry_type string, staff_id string, staff_email string, team_code string, "
        "metric_code string, cycle_type string, valid_from date, valid_to date, location_id string, source_id string, "
        "target_value bigint, updated_at timestamp"
    ),
}

# Only the fields that decide which version of an entity wins.
VERSION_KEY = ("id string, code string, modified_on string, created_on string")

FULFILLMENT = (
    "struct<id: string, code: string, status: string, carrier: string, tracking_code: string, "
    "cod_amount: string, created_on: string, shipped_on: string, modified_on: string>"
)

ORDER_PAYLOAD = ("id string, code string, status string, payment_status string, fulfillment_status string, "
    "packed_status string, received_status string, total string, total_discount string, total_tax string, "
    "customer_id string, source_id string, location_id string, assignee_id string, "
    "created_on string, modified_on string, completed_on string, reference_number string, "
    "tags array<string>, note string, "
    "shipping_address struct<province: string, ward: string, address1: string>, "
    "order_line_items array<struct<id: string, product_id: string, variant_id: string, sku: string, "
    "quantity: string, price: string, discount_amount: string, line_amount: string>>, "
    "prepayments array<struct<id: string, amount: string, payment_method: string, paid_on: string>>, "
    "fulfillments array<" + FULFILLMENT + ">, "
    "discount_items array<struct<source: string, rate: string, value: string, amount: string, reason: string>>"
)

CUSTOMER_PAYLOAD = ("id string, code string, name string, phone_number string, email string, sex string, birthday string, "
    "customer_group_id string, group_name string, status string, assignee_id string, tags array<string>, "
    "notes array<struct<id: string, content: string>>, "
    "addresses array<struct<id: string, province: string, ward: string, address1: string, phone_number: string>>, "
    "contacts array<struct<id: string, type: string, value: string>>, created_on string, modified_on string"
)

PRODUCT_PAYLOAD = ("id string, name string, brand string, product_type string, status string, tags array<string>, "
    "created_on string, modified_on string, "
    "variants array<struct<id: string, sku: string, name: string, barcode: string, unit: string, "
    "variant_prices: array<struct<price_list_id: string, code: string, value: string>>, "
    "inventories: array<struct<location_id: string, on_hand: string, available: string, committed: string, "
    "mac: string>>>>"
)
