"""When each of the 23 commands is accepted: SQL conditions over what it finds, with the reason given if one doesn't hold."""

from __future__ import annotations

BUSY_ELSEWHERE = "k_manages_n > k_manages_it OR k_flies_n > k_flies_it"

#: Conditions in the order they are checked. One that is NULL, for want of a value it needs, does not hold.
GUARDS: dict[str, dict[str, str]] = {
    "add_owner": {"username_exists": "NOT k_user"},
    "add_employee": {"username_exists": "NOT k_user", "tax_id_in_use": "k_taxed <= 0"},
    "add_pilot_role": {"not_an_employee": "k_employee", "already_pilot": "NOT k_pilot", "is_worker": "NOT k_worker", "license_in_use": "k_licensed <= 0"},
    "add_worker_role": {"not_an_employee": "k_employee", "already_worker": "NOT k_worker", "is_pilot": "NOT k_pilot"},
    "add_ingredient": {"barcode_exists": "NOT k_ingredient"},
    "add_drone": {"drone_exists": "k_drone IS NULL", "no_service": "k_svc IS NOT NULL", "pilot_not_employed_by_service": "k_pilot AND k_works"},
    "add_restaurant": {"restaurant_exists": "k_restaurant IS NULL", "no_location": "k_place_found IS NOT NULL", "bad_rating": "rating BETWEEN 1 AND 5"},
    "add_service": {"service_exists": "k_svc IS NULL", "no_location": "k_place_found IS NOT NULL", "manager_not_eligible": "k_worker AND k_manages_n = 0"},
    "add_location": {"location_exists": "k_place_found IS NULL", "coordinates_in_use": "NOT k_taken"},
    "start_funding": {"not_an_owner": "k_owner", "no_restaurant": "k_restaurant IS NOT NULL"},
    "hire_employee": {"already_hired": "NOT k_works", "not_an_employee": "k_employee", "no_service": "k_svc IS NOT NULL",
                      "busy_with_other_service": f"NOT ({BUSY_ELSEWHERE})"},
    "fire_employee": {"not_hired": "k_works", "is_manager": "k_manages_it = 0", "is_flying": "k_flies_n = 0"},
    "manage_service": {"not_only_employer": "k_works AND k_employers = 1", "is_flying": "k_flies_n = 0", "manages_other_service": "k_manages_n <= k_manages_it"},
    "takeover_drone": {"not_employed_by_service": "k_works", "no_drone": "k_drone IS NOT NULL", "is_follower": "k_leads IS NULL", "is_manager": "k_manages_n = 0",
                       "not_a_pilot": "k_pilot"},
    "join_swarm": {"drones_missing_or_same": "k_drone IS NOT NULL AND k_leader IS NOT NULL AND tag <> swarm_leader_tag",
                   "not_piloted": "k_dpilot IS NOT NULL AND k_lpilot IS NOT NULL", "joiner_leads_swarm": "k_followers = 0", "not_together": "k_hover = k_lhover"},
    "leave_swarm": {"no_drone": "k_drone IS NOT NULL", "not_a_follower": "k_leads IS NOT NULL"},
    "load_drone": {"no_drone": "k_drone IS NOT NULL", "no_ingredient": "k_ingredient", "not_at_home_base": "k_hover = k_base", "bad_amount": "more_packages > 0",
                   "over_capacity": "k_aboard + more_packages <= k_cap"},
    "refuel_drone": {"no_drone": "k_drone IS NOT NULL", "not_at_home_base": "k_hover = k_base"},
    "fly_drone": {"not_piloted": "k_drone IS NOT NULL AND k_dpilot IS NOT NULL", "no_destination": "k_place_found IS NOT NULL", "already_there": "destination <> k_hover",
                  "not_enough_fuel": "least(k_fuel, k_min_ffuel) >= cast(leg_fuel AS bigint) + back_fuel", "no_space": "k_occ + k_followers + 1 <= k_space"},
    "purchase_ingredient": {"no_restaurant": "k_restaurant IS NOT NULL", "no_drone": "k_drone IS NOT NULL", "not_same_location": "k_rloc = k_hover",
                            "not_aboard": "k_qty IS NOT NULL", "bad_quantity": "quantity > 0 AND quantity <= k_qty"},
    "remove_ingredient": {"no_ingredient": "k_ingredient", "carried": "k_carriers <= 0"},
    "remove_drone": {"no_drone": "k_drone IS NOT NULL", "carries_payload": "k_items <= 0", "leads_swarm": "k_followers = 0"},
    "remove_pilot_role": {"not_a_pilot": "k_pilot", "is_flying": "k_flies_n = 0"},
}


def verdict(op: str) -> str:
    """The reason of the first guard that does not hold, as SQL; NULL if all hold."""
    return "CASE " + " ".join(f"WHEN NOT coalesce({holds}, false) THEN '{reason}'" for reason, holds in GUARDS[op].items()) + " END"
