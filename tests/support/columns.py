"""Expected output schema of each report: the column names, order and types that consumers depend on."""

REPORT_COLUMNS = {
    "approx_distinct_cards": "kassa_code string, week_start date, card_uses bigint, distinct_cards bigint",
    "approx_frequent_items": "item_identifier string, lines bigint, total_lines bigint",
    "approx_receipt_quantiles": "kassa_code string, percent bigint, sale_count bigint, total decimal(18,6)",
    "available_sources_and_registers": """
        kind string, position bigint, source_folder string, cash_register_code bigint, kind_count bigint""",
    "base_document_chains": """
        source_folder string, cash_register_code bigint, document_number bigint, root_document_number bigint,
        depth bigint, status string""",
    "bonus_liability": """
        counter_type_code bigint, counter_code bigint, credited decimal(28,6), used decimal(28,6),
        uncovered decimal(28,6), expired decimal(28,6), outstanding decimal(28,6)""",
    "bonus_movements": """
        source_folder string, transaction_id_unique bigint, transaction_type bigint, counter_type_code bigint,
        counter_code bigint, change decimal(18,6), expired decimal(18,6), balance decimal(28,6)""",
    "build_manifests": "version_key string, table_name string, ids array<bigint>, records bigint",
    "card_segments": "card string, recency_days bigint, sale_count bigint, revenue decimal(28,6), segment bigint",
    "card_state": """
        card_number string, status string, is_gift boolean, valid_to string, status_changes bigint,
        balance decimal(18,6)""",
    "cash_drawer_check": """
        source_folder string, transaction_id_unique bigint, cash_register_code bigint, previous_id bigint,
        drawer_change decimal(28,6), cash_flow decimal(28,6), unexplained decimal(28,6)""",
    "cashier_anomaly_scores": """
        source_folder string, cashier_code bigint, registrations bigint, void_rate double, return_rate double,
        cancel_rate double, score double""",
    "check_missing_transactions": """
        transaction_id_unique bigint, result string, table_name string, source_folder string,
        transaction_date date, transaction_time string, transaction_type bigint""",
    "classify_deliveries": "delivery_seq bigint, logical_key string, outcome string, records_loaded bigint",
    "column_completeness": """
        transaction_type bigint, position bigint, records bigint, with_value bigint, without_value bigint""",
    "counter_continuity_check": """
        source_folder string, transaction_id_unique bigint, counter_type_code bigint, counter_code bigint,
        previous_source string, previous_id bigint, expected_value decimal(28,6), reported_value decimal(18,6),
        difference decimal(28,6)""",
    "cross_source_duplicates": """
        source_a string, source_b string, transaction_date date, twins bigint, min_id bigint, max_id bigint""",
    "daily_run_metrics": """
        run_date date, loads bigint, completed bigint, success_rate double, mean_seconds double,
        files_processed bigint, transactions_loaded bigint""",
    "decode_all_tables": """
        delivery_seq bigint, line_no bigint, table_name string, source_folder string,
        transaction_id_unique bigint, record_line string""",
    "decode_document_records": """
        delivery_seq bigint, line_no bigint, source_folder string, transaction_id_unique bigint,
        transaction_date date, transaction_time string, transaction_type bigint, cash_register_code bigint,
        document_number bigint, cashier_code bigint, customer_card_numbers string, dimension_value_codes string,
        reserved_10 decimal(18,6), reserved_11 decimal(18,6), reserved_12 decimal(18,6), operation_type bigint,
        shift_number bigint, customer_code decimal(18,6), reserved_16 decimal(18,6),
        document_print_group_code bigint, reserved_18 string, order_id string,
        document_amount_without_discounts decimal(18,6), visitor_count bigint, reserved_22 bigint,
        document_type_code bigint, comment_code bigint, base_document_number bigint, document_info string,
        enterprise_id bigint, employee_code bigint, employee_edit_document_number bigint, department_code string,
        hall_code bigint, service_point_code bigint, reservation_id string, user_variables string,
        external_comment string, revaluation_datetime date, contractor_code bigint, subdivision_id string,
        reserved_39 string, document_coupons string, reserved_44 date""",
    "decode_item_records": """
        delivery_seq bigint, line_no bigint, source_folder string, transaction_id_unique bigint,
        transaction_date date, transaction_time string, transaction_type bigint, cash_register_code bigint,
        document_number bigint, cashier_code bigint, item_identifier string, dimension_value_codes string,
        price_without_discounts decimal(18,6), quantity decimal(18,6),
        position_amount_with_rounding decimal(18,6), operation_type bigint, shift_number bigint,
        final_price decimal(18,6), position_total_amount decimal(18,6), print_group_code bigint,
        article_sku string, registration_barcode string, position_amount_base decimal(18,6), kkt_section bigint,
        reserved_22 bigint, document_type_code bigint, comment_code bigint, reserved_25 bigint,
        document_info string, enterprise_id bigint, employee_code bigint, split_pack_quantity bigint,
        gift_card_external_number string, pack_quantity bigint, item_type_code bigint, marking_code string,
        excise_marks string, personal_modifier_group_code string, stoloto_registration_time date,
        stoloto_ticket_id bigint, reserved_38 bigint, alc_code string, reserved_40 decimal(18,6),
        prescription_data_1 string, prescription_data_2 string, position_coupons string, reserved_44 date""",
    "discount_totals": """
        source_folder string, promotion_code bigint, line_discount decimal(28,6), receipt_discount decimal(28,6),
        rounding decimal(28,6), total_discount decimal(28,6), special_prices bigint, documents bigint""",
    "distribution_check": """
        source_folder string, cash_register_code bigint, document_number bigint, original_type bigint,
        original_amount decimal(28,6), distributed_amount decimal(28,6), difference decimal(28,6)""",
    "employee_revenue": """
        source_folder string, employee_code string, documents bigint, credited_lines bigint, revenue decimal(28,6)""",
    "error_breakdown": "run_id bigint, stage string, errors bigint",
    "error_samples": "run_id bigint, position bigint, stage string, path string, file_name string, run_errors bigint",
    "export_range": """
        format string, source_folder string, transaction_id_unique bigint, transaction_date date,
        transaction_time string, document_number bigint, reserved_12 decimal(18,6), customer_card_numbers string,
        external_comment string""",
    "export_reload_round_trip": """
        table_name string, source_folder string, transaction_id_unique bigint, transaction_date date,
        line_no bigint, record_line string""",
    "export_request_report": "request_seq bigint, outcome string, file_name string, rows_written bigint",
    "export_source_days": "source_selector string, export_date date, line_number bigint, file_name string, line string",
    "export_type_distribution": "source_selector string, export_date date, transaction_type bigint, records bigint",
    "file_lifecycle_state": """
        version_key string, logical_key string, stage string, last_error string, updated_at timestamp_ntz,
        saves bigint, latest_completed boolean""",
    "fingerprint_files": """
        delivery_seq bigint, logical_key string, content_hash string, version_key string, readable boolean,
        processed boolean, db_id string, report_num string, records bigint""",
    "fold_operation_runs": """
        operation_id string, request_id string, operation_type string, status string, requested_date string,
        source_folder string, component string, instance_id string, started_at timestamp_ntz,
        updated_at timestamp_ntz, finished_at timestamp_ntz, error_message string, failed_stage string,
        timeout_report_sent boolean, crash_suspected boolean""",
    "folder_report": """
        run_id bigint, source_folder string, status string, files_found bigint, files_queued bigint,
        files_skipped bigint, files_processed bigint, files_recovered bigint, files_failed bigint,
        last_issue_stage string""",
    "frequent_baskets": "item_set array<string>, set_size bigint, baskets bigint, lift double",
    "id_range_by_source": "transaction_date date, source_folder string, records bigint, min_id bigint, max_id bigint",
    "item_catalogue": """
        item_identifier string, spellings array<string>, barcodes array<string>, article_sku string,
        registrations bigint, sources bigint, first_date date, last_date date""",
    "item_price_history": """
        source_folder string, item_identifier string, period_no bigint, price decimal(18,6),
        previous_price decimal(18,6), valid_from timestamp_ntz, valid_to timestamp_ntz, registrations bigint""",
    "item_recommendations": "card string, position bigint, item_identifier string, score double",
    "items_by_register": """
        source_folder string, transaction_id_unique bigint, position bigint, transaction_time string,
        document_number bigint, item_identifier string, quantity decimal(18,6),
        position_total_amount decimal(18,6)""",
    "items_by_source": """
        source_selector string, transaction_date date, position bigint, source_folder string,
        transaction_id_unique bigint, transaction_time string, document_number bigint, item_identifier string,
        quantity decimal(18,6), position_total_amount decimal(18,6)""",
    "items_since": """
        source_folder string, transaction_id_unique bigint, transaction_date date, transaction_time string,
        document_number bigint, item_identifier string, quantity decimal(18,6),
        position_total_amount decimal(18,6)""",
    "key_audit": "table_name string, records bigint, null_keys bigint, repeated_keys bigint, surplus_records bigint",
    "late_arrivals": "source_folder string, delay_days bigint, records bigint, files bigint",
    "latest_activity": """
        position bigint, transaction_date date, transaction_time string, transaction_type bigint,
        source_folder string, records bigint""",
    "ledger_after_load": """
        logical_key string, remote_path string, requested_date date, source_folder string, content_hash string,
        manifest_tables bigint, manifest_ids bigint, updated_at timestamp_ntz""",
    "ledger_store_check": """
        table_name string, source_folder string, transaction_id_unique bigint, finding string, entries bigint""",
    "linked_cards": "card string, group_card string, group_size bigint",
    "load_backlog": """
        table_name string, source_folder string, transaction_id_unique bigint, transaction_date date,
        record_line string""",
    "loaded_table_counts": "run_id bigint, table_name string, records bigint, record_keys bigint, files bigint",
    "marking_code_reuse": """
        marking_code string, sold bigint, returned bigint, sources bigint, first_date date, last_date date""",
    "missing_deliveries": """
        source_folder string, requested_date date, runs_asked bigint, last_asked_at timestamp_ntz,
        loaded_earlier boolean""",
    "net_item_sales": """
        source_folder string, transaction_date date, item_identifier string, registrations bigint, voids bigint,
        net_quantity decimal(28,6), net_amount decimal(28,6)""",
    "print_group_check": """
        source_folder string, cash_register_code bigint, document_number bigint, print_group bigint,
        declared_total decimal(28,6), item_total decimal(28,6), taxed_total decimal(28,6), status string""",
    "quality_violations": """
        table_name string, source_folder string, transaction_id_unique bigint, rule string, column_name string""",
    "quarantine_files": """
        version_key string, logical_key string, first_delivery_seq bigint, deliveries bigint, reason string,
        line_no bigint, faulty_records bigint, withheld_records bigint""",
    "receipt_balance_check": """
        source_folder string, cash_register_code bigint, document_number bigint, total decimal(18,6),
        item_total decimal(28,6), paid_total decimal(28,6), printed_total decimal(28,6), problems array<string>""",
    "receipt_cards": """
        card string, is_phone boolean, sale_count bigint, revenue decimal(28,6), sources bigint, first_date date,
        last_date date""",
    "receipts": """
        source_folder string, cash_register_code bigint, document_number bigint, status string,
        opened_at timestamp_ntz, ended_at timestamp_ntz, operation_type bigint, total decimal(18,6),
        net_lines bigint, base_document_number bigint, base_total decimal(18,6)""",
    "reconcile_corrections": """
        delivery_seq bigint, table_name string, logical_key string, kept bigint, added bigint,
        withdrawn_ids array<bigint>""",
    "record_change_history": """
        table_name string, source_folder string, transaction_id_unique bigint, delivery_seq bigint, change string,
        old_line string, new_line string, next_delivery_seq bigint""",
    "recover_stale_operations": """
        operation_id string, status string, updated_at timestamp_ntz, finished_at timestamp_ntz,
        error_message string, failed_stage string, crash_suspected boolean, recovered boolean""",
    "recurring_errors": """
        failed_stage string, error_message string, operations bigint, first_occurrence timestamp_ntz,
        last_occurrence timestamp_ntz, last_operation_id string""",
    "reject_records": """
        delivery_seq bigint, line_no bigint, stage string, reason string, position bigint, raw_line string""",
    "repair_column_by_id": """
        transaction_id_unique bigint, source_folder string, result string, old_value string, new_value string""",
    "restated_daily_revenue": """
        source_folder string, transaction_date date, kind string, sales_before bigint, sales_after bigint,
        revenue_before decimal(28,6), revenue_after decimal(28,6), revenue_change decimal(28,6)""",
    "retry_candidates": """
        request_id string, attempts bigint, first_failed_at timestamp_ntz, last_failed_at timestamp_ntz,
        last_error string, action string""",
    "return_audit": """
        source_folder string, cash_register_code bigint, document_number bigint, item_identifier string,
        base_document_number bigint, refunded decimal(28,6), paid decimal(28,6), refunded_so_far decimal(28,6),
        status string""",
    "revenue_forecast": """
        source_folder string, forecast_date date, actual decimal(28,6), naive decimal(28,6), forecast double""",
    "revenue_rollup": """
        level string, kassa_code string, source_folder string, transaction_date date, sale_count bigint,
        revenue decimal(28,6), average_sale double""",
    "route_records": """
        delivery_seq bigint, line_no bigint, raw_line string, field_count bigint, transaction_type bigint,
        table_name string""",
    "run_report": """
        run_id bigint, requested_date date, status string, files_processed bigint, files_skipped bigint,
        files_recovered bigint, transactions_loaded bigint, errors bigint""",
    "sales_line_facts": """
        source_folder string, transaction_id_unique bigint, transaction_type bigint, cash_register_code bigint,
        document_number bigint, operation_type bigint, item_identifier string, quantity decimal(18,6),
        position_total_amount decimal(18,6), closed_at timestamp_ntz, cards array<string>,
        special_price decimal(18,6), credited_employee string, line_discount decimal(28,6),
        promotion_codes array<bigint>""",
    "shift_check": """
        source_folder string, cash_register_code bigint, shift_number bigint, software_revenue decimal(18,6),
        fiscal_revenue decimal(18,6), software_income decimal(18,6), fiscal_income decimal(18,6),
        cash_in decimal(28,6), cash_out decimal(28,6), status string""",
    "silent_value_loss": """
        source_folder string, table_name string, position bigint, lost_values bigint, files bigint, example string""",
    "suspect_counts": "source_folder string, records bigint",
    "table_census": "table_name string, records bigint, sources bigint, first_date date, last_date date",
    "tender_totals": """
        source_folder string, transaction_date date, cash decimal(28,6), card decimal(28,6),
        prepayment decimal(28,6), gift_internal decimal(28,6), custom decimal(28,6), gift_external decimal(28,6),
        card_cash_out decimal(28,6), other_tender decimal(28,6), total decimal(28,6), payments bigint""",
    "top_items_per_kassa": """
        kassa_code string, position bigint, item_identifier string, net_amount decimal(28,6), share double,
        running_share double""",
    "transaction_id_gaps": "source_folder string, gap_first bigint, gap_last bigint, missing_ids bigint",
    "unsent_fiscal_documents": """
        source_folder string, cash_register_code bigint, spell_no bigint, started_at timestamp_ntz,
        cleared_at timestamp_ntz, reports bigint, peak_documents bigint, oldest_days bigint,
        last_error_codes string""",
    "upsert_transactions": """
        table_name string, source_folder string, transaction_id_unique bigint, delivery_seq bigint,
        line_no bigint, action string, old_date date, new_date date""",
    "vat_by_rate": """
        source_folder string, transaction_date date, rate string, amount decimal(28,6), reported bigint,
        unsupported bigint""",
}
