"""DuckDB SQL reference implementations of the tree SHAP queries, computed from the Shapley value definition.

For each leaf, the queries enumerate every coalition of the feature slots on its decision path.
"""

from holdfast.plans.shared_sql import SCORED_CUSTOMERS_CTES, present

_SHAP_CTES = f"""{SCORED_CUSTOMERS_CTES},
nodes as (select * from model_nodes where bundle = 'final'),
steps as (
    select leaf, reward, parent.slot, parent.cut, child.node_no % 2 = 1 as goes_right,
        child.cover / parent.cover as share
    from (select node_id as leaf, leaf_value as reward, tree_no, node_no >> unnest(range(31))::int as node_no
            from nodes where is_leaf)
        join nodes as child using (tree_no, node_no)
        join nodes as parent on parent.tree_no = child.tree_no and parent.node_no = child.node_no // 2),
paths as (
    select id, leaf, reward, count(*)::int as players, list(slot order by slot) as slots,
        list(met order by slot) as met, list(share order by slot) as shares
    from (select id, leaf, reward, slot, bool_and((slot_value > cut) = goes_right)::double as met,
            product(share) as share
        from steps join slot_values using (slot) group by all)
    group by all),
coalitions as (
    select *, unnest(range(1 << players)) as coalition
    from (select *, unnest(range(1, players + 1)) as player from (select distinct * exclude (id) from paths))),
effects as (
    select leaf, met, slots[player] as slot, sum(
        reward * (met[player] - shares[player])
        * gamma(bit_count(coalition) + 1) * gamma(players - bit_count(coalition)) / gamma(players + 1)
        * list_product([if(other = player, 1, if((coalition >> (other - 1)) % 2 = 1, met[other], shares[other]))
            for other in range(1, players + 1)])) as effect
    from coalitions where (coalition >> (player - 1)) % 2 = 0 group by all),
shapley as (select id, slot, sum(effect) as shap_value from paths join effects using (leaf, met) group by all)"""

TREE_SHAP = f"""
with recursive {_SHAP_CTES}
select id as customer_id, slot, slot_value, shap_value from shapley join slot_values using (id, slot)"""

SHAP_GLOBAL = f"""
with recursive {_SHAP_CTES}
select slot, row_number() over (order by shap_mean desc, slot)::int as slot_rank, shap_mean
from (select slot, avg(abs(shap_value)) as shap_mean from shapley group by slot) qualify slot_rank <= 15"""

SHAP_TOP_DRIVERS = f"""
with recursive {_SHAP_CTES}
select id as customer_id, row_number() over (partition by id order by abs(shap_value) desc, slot)::int as driver_rank,
    slot, shap_value, shap_value > 0 as towards_churn
from shapley qualify driver_rank <= 10"""

SHAP_BY_GROUP = f"""
with recursive {_SHAP_CTES}
select feature_group, count(*)::int as slots, coalesce(sum(shap_mean), 0) as importance,
    row_number() over (order by importance desc, feature_group)::int as group_rank
from model_slots left join (select slot, avg(abs(shap_value)) as shap_mean from shapley group by slot) using (slot)
group by feature_group"""

SHAP_BREAKDOWN = f"""
with recursive {_SHAP_CTES}
select customer_id, z - sum(shap_value) as base_value, sum(greatest(shap_value, 0)) as push_up,
    sum(least(shap_value, 0)) as push_down, z as log_odds, p as churn_probability
from scored join shapley using (id) group by customer_id, z, p"""

SHAP_DEPENDENCE = f"""
with recursive {_SHAP_CTES}
select customer_id,
    coalesce({present("tenure_months")}, (select fill from model_slots where slot = 'tenure_months')) as feature_value,
    coalesce({present("csat_score")}, (select fill from model_slots where slot = 'csat_score')) as second_value,
    coalesce(shap_value, 0) as shap_value
from records left join (from shapley where slot = 'tenure_months') using (id)"""
