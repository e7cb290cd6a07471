"""Reference SQL per query name, for DuckDB over the tables registered as
views under their names. Each statement lives beside the operator it
checks; this module only gathers them."""

from __future__ import annotations

from hestia.operators import ( history, leads, listings, maintenance, market,
                               network, valuation)

ORACLE_SQL: dict[str, str] = {
    "portfolio_summary": market.PORTFOLIO_SUMMARY_SQL,
    "demand_summary": market.DEMAND_SUMMARY_SQL,
    "city_market_table": market.CITY_MARKET_TABLE_SQL,
    "city_hotspots": market.CITY_HOTSPOTS_SQL,
    "price_by_type": market.PRICE_BY_TYPE_SQL,
    "price_index_by_type": market.PRICE_INDEX_BY_TYPE_SQL,
    "recent_sales": market.RECENT_SALES_SQL,
    "agency_network": network.AGENCY_NETWORK_SQL,
    "main_sites": network.MAIN_SITES_SQL,
    "network_totals": network.NETWORK_TOTALS_SQL,
    "enrich_listings": listings.ENRICH_LISTINGS_SQL,
    "filter_listings": listings.FILTER_LISTINGS_SQL,
    "search_listings": listings.SEARCH_LISTINGS_SQL,
    "listing_by_id": listings.LISTING_BY_ID_SQL,
    "recommended_listings": listings.RECOMMENDED_LISTINGS_SQL,
    "priority_listings": listings.PRIORITY_LISTINGS_SQL,
    "enrich_requests": leads.ENRICH_REQUESTS_SQL,
    "requests_by_email": leads.REQUESTS_BY_EMAIL_SQL,
    "latest_requests": leads.LATEST_REQUESTS_SQL,
    "request_status_counts": leads.REQUEST_STATUS_COUNTS_SQL,
    "request_status_counts_all": leads.REQUEST_STATUS_COUNTS_ALL_SQL,
    "top_agencies": leads.TOP_AGENCIES_SQL,
    "top_agencies_all": leads.TOP_AGENCIES_ALL_SQL,
    "hot_leads": leads.HOT_LEADS_SQL,
    "arbitration_queue": leads.ARBITRATION_QUEUE_SQL,
    "latest_requests_per_client": leads.LATEST_REQUESTS_PER_CLIENT_SQL,
    "recently_viewed": history.RECENTLY_VIEWED_SQL,
    "stream_recently_viewed": history.RECENTLY_VIEWED_SQL,
    "views_as_shown": history.VIEWS_AS_SHOWN_SQL,
    "estimate_listing_values": valuation.ESTIMATE_LISTING_VALUES_SQL,
    "sales_price_per_m2_by_city": valuation.SALES_PRICE_PER_M2_BY_CITY_SQL,
    "load_sales_history": maintenance.LOAD_SALES_HISTORY_SQL,
    "load_agencies": maintenance.LOAD_AGENCIES_SQL,
    "append_new_requests": maintenance.APPEND_NEW_REQUESTS_SQL,
    "visitor_sessions": history.VISITOR_SESSIONS_SQL,
    "price_drop_alerts": history.PRICE_DROP_ALERTS_SQL,
    "lead_response_backlog": leads.RESPONSE_BACKLOG_SQL,
    "agency_performance": network.AGENCY_PERFORMANCE_SQL,
    "import_partner_listings": maintenance.IMPORT_PARTNER_LISTINGS_SQL,
    "cascade_delete_agencies": maintenance.CASCADE_DELETE_AGENCIES_SQL,
    "cascade_delete_listings": maintenance.CASCADE_DELETE_LISTINGS_SQL,
}
