FROM {country_category_revenue_report}
