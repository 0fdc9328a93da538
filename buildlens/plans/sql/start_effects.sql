with ready as (
    select b.id as build_id
    from builds b join projects p on p.id = b.project_id
    where b.status = 'succeeded' and not b.effects_started and b.pr_number is null and b.branch = p.default_branch
), found as (
    select distinct build_id, name from discovered_effects where build_id in (select build_id from ready)
), named as (
    select build_id, name, true as wanted, false as stored from found where name is not null
    union all
    select build_id, name, false, true from build_effects where build_id in (select build_id from found)
), steps as (
    select build_id, name, bool_or(wanted) as wanted, bool_or(stored) as stored from named group by build_id, name
)
select build_id, name,
    case when not wanted then 'drop' when stored then 'reset' else 'insert' end as action,
    case when wanted then 'pending' end as new_status
from steps
